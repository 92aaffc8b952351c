"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    reference_connected_components,
    read,
    table,
    with_colliding_columns,
)
from tests.support import rows
from tillhouse.llm import queries
from tillhouse.llm.embeddings import learn_rotation, link_embeddings


def embeddings(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def exact_adjacency_matrix(vectors):
    return (units(vectors) @ units(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_rotation_balances_bits_and_reduces_quantization_error():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((2000, 16)) * np.geomspace(5, 0.2, 16)
    rotation = learn_rotation(vectors, rng)

    np.testing.assert_allclose(rotation.T @ rotation, np.eye(16), atol=1e-9)
    assert np.abs((vectors @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]
    assert np.abs(vectors @ rotation).sum() > np.abs(vectors @ random_rotation).sum()


@pytest.mark.parametrize("shift", [0, 1], ids=["centred", "in one cone"])
def test_finds_pairs_near_threshold_without_false_positives(spark, shift):
    rng = np.random.default_rng(6)
    originals = units(rng.standard_normal((1000, 48)) + shift)
    vectors = np.vstack(
        [originals, 3 * (originals + 0.33 * units(rng.standard_normal((1000, 48))))]
    )
    expected = exact_adjacency_matrix(vectors).sum(axis=1)

    linked = table(
        link_embeddings(embeddings(spark, vectors), max_sample=500).orderBy("vec_id")
    )

    assert 500 < expected.sum() < 1500
    assert (linked.n_links <= expected).all()
    assert linked.n_links.sum() >= 0.98 * expected.sum()


def test_counts_links_once_for_skewed_bucket_duplicates_and_chain(spark):
    rng = np.random.default_rng(7)
    dense_cluster = 1 + 0.01 * rng.standard_normal((600, 32))
    angles = np.arange(10) * 0.2
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    vectors = np.vstack(
        [
            dense_cluster,
            np.tile(dense_cluster[0], (300, 1)),
            chain,
            rng.standard_normal((900, 32)),
        ]
    )
    vectors = rng.permutation(vectors)
    adjacency = exact_adjacency_matrix(vectors)
    edges = [
        (a, b) for a in range(len(vectors)) for b in np.flatnonzero(adjacency[a])[:2]
    ]
    component_ids = reference_connected_components(range(len(vectors)), edges)

    assert rows(link_embeddings(embeddings(spark, vectors))) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1]] * 2
    valid = [
        [1, 1],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1, 1, 0],
        [-5, 1],
        [-5, 1],
        [1, 1],
    ]
    ids = [*range(12), 20, 21, 22, 23, 24, 24, None]

    linked_df = link_embeddings(
        with_colliding_columns(embeddings(spark, invalid + valid, ids))
    )

    assert rows(linked_df) == [
        *((n, 0, n, True) for n in range(12)),
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False), (23, 0, 23, True)],
        *[(24, 1, 24, True), (24, 1, 24, True), (None, 0, None, True)],
    ]
    assert link_embeddings(embeddings(spark, [])).isEmpty()


def test_embeddings_table_link_counts_match_brute_force(spark, sample_dir):
    vectors = np.stack(
        read(sample_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    linked = table(queries.embedding_duplicates(spark, sample_dir).orderBy("vec_id"))
    assert list(linked.n_links) == list(exact_adjacency_matrix(vectors).sum(axis=1))
