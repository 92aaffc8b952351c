"""Ready-to-run jobs: each takes a session and a folder of input tables, and returns a DataFrame.

A plan only wires inputs to the library. Output is written to a scratch folder, so plans suit ad hoc
analyses and trial runs; the CLI runs the same jobs against permanent locations.
`sql/` contains independent DuckDB reference queries that the tests compare the results against.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "ingest loads tables quality reports analytics baskets streams models".split()
)


def available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans, keyed by name. Every public function of a plan module is a plan."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
