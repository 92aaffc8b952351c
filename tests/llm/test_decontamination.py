"""Benchmark items are found verbatim and after edits, and nothing else is."""

import os
import random

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    read,
    with_colliding_columns,
)
from tests.support import make_df, rows
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import decontaminate, mark_leaks
from tillhouse.llm.edit_distance import find_closest_passage
from tillhouse.llm.frames import store
from tillhouse.llm.text import plain_words

ITEM_TYPES = {"item_id": "bigint", "text": "string"}


def benchmark(spark, texts):
    return make_df(spark, ITEM_TYPES, list(enumerate(texts)))


def leaks(docs, items, **settings):
    return rows(
        mark_leaks(docs, items, **settings).selectExpr("doc_id", "inline(leaks)")
    )


def find_leaks_brute_force(texts, items, share):
    """Document, item and distance wherever the closest passage is close enough."""
    patterns = [words.tolist() for words in plain_words(items).hashes]
    for doc_id, words in enumerate(
        words.tolist() for words in plain_words(texts).hashes
    ):
        for item_id, pattern in enumerate(patterns):
            distance = find_closest_passage(pattern, words)[0]
            if distance <= share * len(pattern) + 1e-9:
                yield doc_id, item_id, distance


def apply_random_edits(text, edits, pick):
    words = text.split()
    for place in sorted(pick.sample(range(len(words)), edits), reverse=True):
        words[place] = pick.choice(["", "other", f"extra {words[place]}"])
    return " ".join(words)


@pytest.mark.parametrize("share", [0.1, 0.2])
def test_items_with_the_most_edits_reach_the_target_recall(spark, share):
    pick = random.Random(8)
    sizes = [10, 14, 20, 25, 33, 47, 60, 150]
    items = [generate_text(size, size) for size in sizes]
    planted = [
        apply_random_edits(item, int(share * size) + too_many, pick)
        for item, size in zip(items, sizes)
        for too_many in [0] * 30 + [2] * 5
    ]
    texts = [
        f"{generate_text(1000 + n, n % 40)} {text} {generate_text(2000 + n, 40)}"
        for n, text in enumerate(planted)
    ]
    expected = set(find_leaks_brute_force(texts, items, share))

    found = leaks(
        documents(spark, texts), benchmark(spark, items), max_edit_share=share
    )

    assert {leak[:3] for leak in found} <= expected
    assert len(found) >= 0.95 * len(expected) >= 0.95 * 240


def test_unedited_items_are_always_found_and_located_in_every_block(spark):
    items = [generate_text(size, size, "ba de fi gu hy") for size in range(1, 70, 3)]
    texts = [
        f"{generate_text(n, n)} \U0001f600{item.upper().replace(' ', ',  ')}"
        for n, item in enumerate(items)
    ]

    found = leaks(documents(spark, texts), benchmark(spark, items), block_words=400)

    assert [leak for leak in found if leak[0] == leak[1]] == [
        (n, n, 0, text.index("\U0001f600") + 1, len(text))
        for n, text in enumerate(texts)
    ]


def test_blocks_find_the_same_leaks_without_storing_any_text(spark, monkeypatch):
    items = [generate_text(size, size, "ba de fi gu hy") for size in (20, 21, 22)]
    texts = [" ".join(items), items[2], items[2], generate_text(1, 50), "", None]
    docs = with_colliding_columns(documents(spark, texts, doc_id=[0, 1, 1, None, 4, 5]))
    at_once = mark_leaks(docs, benchmark(spark, items)).collect()
    written = []

    def recorded(step):
        written.append(step.schema.simpleString())
        return store(step)

    monkeypatch.setattr(decontamination, "store", recorded)
    in_blocks = mark_leaks(docs, benchmark(spark, items), block_words=1).collect()

    assert [len(row.leaks) for row in at_once] == [3, 1, 1, 0, 0, 0]
    assert sorted(in_blocks, key=str) == sorted(at_once, key=str)
    assert [step for step in written if "text" in step] == [
        "struct<item_id:bigint,text:string>"
    ]


def test_items_are_split_into_words_and_indexed_in_tasks(spark, monkeypatch):
    caller = os.getpid()

    def only_in_tasks(function):
        def guarded(*arguments):
            if os.getpid() == caller:
                raise RuntimeError(f"{function.__name__} ran outside a task")
            return function(*arguments)

        return guarded

    for name in ("plain_words", "_walks_needed"):
        monkeypatch.setattr(
            decontamination, name, only_in_tasks(getattr(decontamination, name))
        )
    item = generate_text(1, 20)

    assert leaks(documents(spark, [item]), benchmark(spark, [item])) == [
        (0, 0, 0, 0, len(item))
    ]


def test_odd_documents_and_items(spark):
    values = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "la lo " * 500),
        (4, "la lo " * 500),
        (None, "an id"),
    ]
    docs = edge_case_documents(spark)
    items = with_colliding_columns(make_df(spark, ITEM_TYPES, values))

    assert leaks(docs, items) == [(5, 4, 0, 0, 2999), (None, None, 0, 8, 13)]
    assert decontaminate(docs, items).collect() == docs.where("doc_id != 5").collect()
    assert leaks(docs, items.limit(0)) == leaks(docs.limit(0), items) == []


def test_the_corpus_leaks_just_where_it_quotes_an_item(spark, medium_dir):
    docs = read(medium_dir, "documents")
    items = read(medium_dir, "benchmark")
    quoted = [
        (doc_id, item.item_id)
        for doc_id, text in zip(docs.doc_id, docs.text.str.lower())
        for item in items.itertuples()
        if item.text.lower() in text
    ]
    assert rows(
        queries.benchmark_leaks(spark, medium_dir), "doc_id", "item_id"
    ) == sorted(quoted)
