"""Find near-duplicate embeddings using iterative quantisation and multi-index hashing.

Iterative quantisation (Gong and Lazebnik, 2011) learns a rotation under which a vector's signs form
a balanced binary code with low quantisation error. Each code is split into substrings, one key per
hash table (Norouzi, Punjani and Fleet, 2012). Vectors that share a bucket and are close in Hamming
distance are then compared by exact cosine similarity.

Candidate pairs are never materialised as rows. Buckets are split into tiles of bounded size, and
each tile emits only the link count and local connected component of its vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import sample_rows, store
from tillhouse.operators.components import contract_to_stars
from tillhouse.operators.frames import join_skewed_summary

_VECTOR_KEY = ["vector_hash", "vector_check"]
_TILE_KEY = ["table", "bucket", "low_block", "high_block"]
_VALID_VECTOR_SQL = (
    "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
)

_TARGET_BUCKET_SIZE = 64
_MAX_BLOCK_VECTORS = 1024
_MAX_TABLES = 128
_ROTATION_BITS = 128
_ROTATION_STEPS = 20


@dataclass(frozen=True)
class Quantiser:
    """Encodes each vector as one key of `bits` bits per hash table.

    The Hamming distance between matching vectors, summed over all keys, rarely exceeds `radius`.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    bits: int
    radius: int = 0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        signs = (unit_vectors - self.centre) @ self.projection[
            :, : self.tables * self.bits
        ] > 0
        substrings = signs.reshape(len(unit_vectors), self.tables, self.bits)
        return (substrings @ (1 << np.arange(self.bits))).astype(np.int32)


def fit_quantiser(
    unit_vectors: np.ndarray, num_vectors: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser on unit vectors sampled from a dataset of size `num_vectors`.

    The key length is chosen to keep buckets small. Tables are then added until synthetic pairs with
    cosine similarity exactly at `threshold` share a bucket at a rate of at least `recall`. If that
    requires too many tables, the key length is reduced.
    """
    rng = np.random.default_rng(0)
    centre = unit_vectors.mean(axis=0)
    anchors = unit_vectors[rng.integers(len(unit_vectors), size=2000)]
    perturbed = _perturb_to_cosine(anchors, threshold, rng)
    projection = np.zeros((unit_vectors.shape[1], 0))
    target_bits = int(np.clip(np.log2(num_vectors / _TARGET_BUCKET_SIZE), 4, 30))
    for num_bits in range(target_bits, 0, -1):
        for num_tables in range(1, _MAX_TABLES + 1):
            while projection.shape[1] < num_tables * num_bits:
                projection = np.hstack(
                    [projection, learn_rotation(unit_vectors - centre, rng)]
                )
            quantiser = Quantiser(centre, projection, num_tables, num_bits)
            differences = quantiser.keys(anchors) ^ quantiser.keys(perturbed)
            distances = np.bitwise_count(differences).sum(axis=1)
            if (differences == 0).any(axis=1).mean() >= recall:
                return Quantiser(
                    centre, projection, num_tables, num_bits, int(distances.max())
                )
    return Quantiser(centre, projection, tables=1, bits=0)


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the leading principal axes, rotated to minimise binary quantisation error."""
    axes = np.linalg.eigh(centred.T @ centred)[1][:, -_ROTATION_BITS:]
    projected = centred @ axes
    rotation = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2))[0]
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(
            projected.T @ np.sign(projected @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return axes @ rotation


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    max_sample: int = 4_000,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose cosine similarity is at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links`, `component_id` (the minimum id in its
    connected component) and `kept` (whether `vec_id` equals `component_id`). Similarity is computed
    in double precision. Pairs below the threshold are never linked, and identical vectors always
    are. Pairs at the threshold are linked with probability `recall`, and closer pairs with higher
    probability. The quantiser is fitted on at most `max_sample` vectors, but all are indexed.

    Rows with a null id are never linked, nor are vectors that are null, empty, all zero, or contain
    a null or non-finite value. Vectors of different dimensions are not linked to each other.
    Duplicate rows count as copies and produce duplicate output rows. Other columns are ignored.
    """
    rows = embeddings.selectExpr(
        "bigint(vec_id)", "cast(embedding AS array<double>) AS vector"
    )
    is_valid = F.expr(f"vec_id IS NOT NULL AND {_VALID_VECTOR_SQL}")
    rows = rows.withColumns(
        {
            "vector_hash": F.xxhash64("vector", is_valid),
            "vector_check": F.hash("vector", is_valid),
        }
    )
    grouped = rows.where(is_valid).groupBy(*_VECTOR_KEY, "vector")
    vectors = store(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    tile_links = store(_find_links(vectors, threshold, recall, max_sample))
    degrees = tile_links.groupBy(*_VECTOR_KEY).agg(F.sum("links").alias("links"))
    components = contract_to_stars(tile_links.select("node", "lowest")).selectExpr(
        "high AS node", "low"
    )
    link_summary = (
        vectors.drop("vector")
        .join(degrees, _VECTOR_KEY, "left")
        .join(components, "node", "left")
    )
    return join_skewed_summary(
        rows.drop("vector"), link_summary, _VECTOR_KEY, "left"
    ).selectExpr(
        "vec_id",
        "nvl(links, 0) + nvl(copies, 1) - 1 AS n_links",
        "coalesce(low, node, vec_id) AS component_id",
        "vec_id <=> coalesce(low, node, vec_id) AS kept",
    )


def _find_links(
    vectors: DataFrame, threshold: float, recall: float, max_sample: int
) -> DataFrame:
    """Return each linked vector's degree (`links`) and component minimum (`lowest`) per tile."""
    num_vectors, max_dim = vectors.selectExpr(
        "count(*)", "nvl(max(size(vector)), 1)"
    ).first()
    sample = sample_rows(vectors, max_sample, *_VECTOR_KEY).toArrow()["vector"]
    unit_vectors = (
        _unit_vectors(sample.combine_chunks(), max_dim)
        if num_vectors
        else np.ones((1, 1))
    )
    quantiser = fit_quantiser(unit_vectors, max(num_vectors, 1), threshold, recall)
    quantiser_bc = vectors.sparkSession.sparkContext.broadcast(quantiser)
    radius = quantiser.radius

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return pa.array(
            list(quantiser_bc.value.keys(_unit_vectors(column, max_dim))),
            pa.list_(pa.int32()),
        )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.filter(_candidate_pair_mask(tile, radius).any(axis=1))

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(tile, radius, threshold)

    # Replicate only the codes to every table. Join a full vector only where it has a candidate.
    codes = vectors.select(
        *_VECTOR_KEY, F.size("vector").alias("width"), encode("vector").alias("keys")
    )
    tiles = _assign_tiles(store(codes))
    return (
        tiles.groupBy(*_TILE_KEY)
        .applyInArrow(filter_candidates, tiles.schema)
        .join(vectors, _VECTOR_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            rerank,
            "vector_hash long, vector_check int, node long, links long, lowest long",
        )
    )


def _assign_tiles(codes: DataFrame) -> DataFrame:
    """Hash-partition buckets into blocks and replicate each code to all tiles with its block.

    A tile is a pair of blocks, and most buckets fit in one block. For skewed buckets, block size
    grows with the bucket up to a limit, balancing tile size against replication.
    """
    entries = codes.selectExpr("*", "posexplode(keys) AS (table, key)").withColumn(
        "bucket", F.expr("shiftleft(bigint(width), 32) + key")
    )
    block_size = f"least(greatest(2 * sqrt(count(*)), {_TARGET_BUCKET_SIZE}), {_MAX_BLOCK_VECTORS})"
    num_blocks = F.expr(
        f"if(count(*) <= {4 * _TARGET_BUCKET_SIZE}, 1, int(ceil(count(*) / {block_size})))"
    )
    block_counts = entries.groupBy("table", "bucket").agg(num_blocks.alias("blocks"))
    return (
        join_skewed_summary(entries, block_counts, ["table", "bucket"])
        .selectExpr(
            "*",
            "pmod(vector_check, blocks) AS block",
            "explode(sequence(0, blocks - 1))",
        )
        .withColumns(
            {
                "low_block": F.least("block", "col"),
                "high_block": F.greatest("block", "col"),
            }
        )
        .select(*_TILE_KEY, "block", *_VECTOR_KEY, "keys")
    )


def _candidate_pair_mask(tile: pa.Table, radius: int) -> np.ndarray:
    """Return a mask of the pairs within Hamming distance `radius`.

    To avoid double counting, a pair is included only in the first tile where it collides.
    """
    tile_table_idx, _, low_block, high_block = (
        tile[name][0].as_py() for name in _TILE_KEY
    )
    group_ids = (
        tile["block"].to_numpy() if low_block != high_block else np.arange(len(tile))
    )
    pair_mask = group_ids[:, None] != group_ids
    distances = np.zeros(pair_mask.shape, np.uint16)
    for table_idx, keys in enumerate(_to_matrix(tile["keys"]).T.copy()):
        key_distances = np.bitwise_count(keys[:, None] ^ keys)
        distances += key_distances
        if table_idx < tile_table_idx:
            pair_mask &= key_distances != 0
    return pair_mask & (distances <= radius)


def _rerank(tile: pa.Table, radius: int, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    vectors = _rescale(_to_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = _candidate_pair_mask(tile, radius) & (
        vectors @ vectors.T / np.outer(norms, norms) >= threshold
    )

    labels = np.arange(len(tile), dtype=np.int32)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        labels = labels[labels]
    return (
        tile.select([*_VECTOR_KEY, "node"])
        .append_column("links", [adjacency @ tile["copies"].to_numpy()])
        .append_column("lowest", tile["node"].take(labels))
        .filter(adjacency.any(axis=1))
    )


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to prevent overflow when squaring, without losing precision."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)


def _unit_vectors(column: pa.ListArray, dim: int) -> np.ndarray:
    """Return L2-normalised vectors, zero-padded to `dim` dimensions."""
    value_mask = np.arange(dim) < column.value_lengths().to_numpy()[:, None]
    vectors = np.zeros(value_mask.shape)
    vectors[value_mask] = column.flatten().to_numpy()
    return _normalise(_rescale(vectors))


def _perturb_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector to the given cosine similarity, in a direction in which the data vary."""
    directions = rng.permutation(unit_vectors) - rng.permutation(unit_vectors)
    directions += 1e-6 * rng.standard_normal(unit_vectors.shape)
    directions -= unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * _normalise(directions)
