"""Test the grouped prefix-filter join against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import duckdb
import pytest

from tests.llm.corpus import (
    documents,
    reference_connected_components,
    edge_case_documents,
    generate_text,
    split_words,
    with_colliding_columns,
)
from tests.support import rows
from tillhouse.llm import jaccard, queries


def shingles(text, size):
    words = split_words(text)
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def generate_near_duplicate_texts(seed):
    """Generate near-duplicate clusters by copying earlier texts, usually with a small edit."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + n, rng.choice([1, 4, 8, 12, 40, 90]), "a b").split()
        for n in range(25)
    ]
    for _ in range(250):
        words = list(rng.choice(texts))
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(3)] = rng.choices(
            ["X", "x", "yy"], k=rng.randrange(3)
        )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(("words", "percent"), [(5, 75), (2, 60), (1, 90)])
def test_pairs_and_clusters_match_brute_force(spark, words, percent):
    texts = generate_near_duplicate_texts(words)
    sets = [shingles(text, words) for text in texts]
    representative_ids = [
        sets.index(doc_set) if doc_set else n for n, doc_set in enumerate(sets)
    ]
    pairs = [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    ]
    similar_pairs = [pair for pair in pairs if 100 * pair[2] >= percent * pair[3] > 0]
    component_ids = reference_connected_components(
        range(len(texts)), [pair[:2] for pair in similar_pairs]
    )

    index = jaccard.index_documents(documents(spark, texts), words, percent)

    assert rows(jaccard.find_similar_pairs(index)) == [
        pair for pair in similar_pairs if set(pair[:2]) <= set(representative_ids)
    ]
    assert rows(jaccard.cluster_documents(index)) == [
        (n, len(sets[n]), component_ids[n], representative_ids[n])
        for n in range(len(texts))
    ]


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    words = generate_text(1, 200).split()
    rng = random.Random(9)
    candidate_counts = []
    edit_positions = [rng.sample(range(200), rng.randrange(4)) for _ in range(1500)]
    texts = [
        " ".join(f"own{n}" if i in positions else word for i, word in enumerate(words))
        for n, positions in enumerate(edit_positions)
    ]
    original_verify = jaccard._verified

    def verify_spy(pairs, index):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, index)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    clusters_df = jaccard.cluster_documents(
        jaccard.index_documents(documents(spark, texts))
    )

    assert set(rows(clusters_df, "component_id")) == {(0,)}
    assert sum(candidate_counts) < 5 * len(texts)


def test_clusters_edge_case_rows_and_pair_exactly_at_threshold(spark):
    boundary_docs = documents(
        spark,
        ["a b c d e f g", "A b c\nd e f g h", "la lo la lo la lo"],
        doc_id=[60, 61, 62],
    )
    docs = edge_case_documents(spark).unionByName(
        boundary_docs, allowMissingColumns=True
    )

    clusters_df = jaccard.cluster_documents(jaccard.index_documents(docs))

    assert rows(clusters_df.drop("representative_id")) == [
        *[(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 3), (4, 1, 4), (5, 2, 5)],
        *[
            (50, 1, 50),
            (50, 1, 50),
            (60, 3, 60),
            (61, 4, 60),
            (62, 2, 5),
            (None, 1, None),
        ],
    ]


def test_duplicate_ids_keep_row_whose_text_sorts_last(spark):
    values = [
        *[(1, None), (1, "first"), (1, "second"), (1, "another")],
        *[(2, "copied"), (3, "Copied"), (3, "Copied"), (4, None), (4, None)],
        *[(None, "copied"), (None, "copied")],
    ]
    ids, texts = zip(*values)
    docs = with_colliding_columns(documents(spark, texts, doc_id=ids, rows=ids))

    deduped_df = jaccard.drop_near_duplicates(docs)

    assert deduped_df.dtypes == docs.dtypes
    assert rows(deduped_df, "doc_id", "text") == [
        (1, "second"),
        (2, "copied"),
        (4, None),
        *values[-2:],
    ]


def test_corpus_clusters_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = sorted(connection.execute(queries.NEAR_DUPLICATES_SQL).fetchall())
    assert rows(queries.near_duplicates(spark, medium_dir)) == expected
