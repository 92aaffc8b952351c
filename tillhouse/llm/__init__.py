"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. `queries` wires each operator to a folder of
tables, and `corpus_pipeline.py` in the repository root chains five of them.
"""
