"""Exact Jaccard similarity self-join on word shingles, using group-based prefix filtering.

Shingles are sorted by ascending frequency. Two sets can only meet the threshold if their prefixes
(their first few shingles) overlap. Sets with the same size and prefix behave identically under
every filter, so filters run on pairs of groups, which are then expanded to document pairs and
verified (Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", 2012). Shingles are compared
by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import annotate, store
from tillhouse.llm.hashing import hash_rows
from tillhouse.llm.text import Sequences, split_on_whitespace
from tillhouse.operators.components import contract_to_stars
from tillhouse.operators.frames import join_skewed_summary

_SET_KEY = ["set_hash", "set_check"]


@dataclass(frozen=True)
class PrefixIndex:
    """Materialized tables used to find similar document pairs.

    `documents` holds each row's `doc_id`, `n_shingles` and `representative_id`, the minimum id with
    an identical shingle set. `members` holds the representatives that may have a match, with their
    `size`, `group` and the shingles `shared` with other sets. `postings` is an inverted index with
    one row per `shingle` in a `group`'s prefix; `reach` counts the shingles from that one onward.
    """

    percent: int
    documents: DataFrame
    members: DataFrame
    postings: DataFrame


def index_documents(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 75
) -> PrefixIndex:
    """Build a prefix index to match documents with at least `threshold_pct` Jaccard similarity.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_size`
    words yields one shingle. Rows with no words, a null text or a null `doc_id` never match. Ids
    should be unique: duplicate rows produce duplicate results, and different texts with the same
    id are compared independently. Columns other than `doc_id` and `text` are ignored.
    """
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    texts = docs.select("doc_id", "text")

    def compute_fingerprints(chunk: list[str]) -> list[np.ndarray]:
        sets = shingle_sets(chunk, shingle_size)
        return [sets.lengths, *_set_digests(sets)]

    fingerprints = annotate(
        texts, compute_fingerprints, "size long, set_hash long, set_check long"
    )
    fingerprints = store(fingerprints.drop("text"))
    by_set = fingerprints.where("size > 0").groupBy(*_SET_KEY, "size")
    representatives = store(by_set.agg(F.min("doc_id").alias("lowest")))
    documents = fingerprints.join(
        representatives, [*_SET_KEY, "size"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl2(doc_id, nvl(lowest, doc_id), NULL) AS representative_id",
    )
    candidate_ids = _prune_unmatchable_sets(
        texts, representatives, shingle_size, threshold_pct
    )
    members = store(
        _members(
            texts.join(candidate_ids, "doc_id", "left_semi"),
            shingle_size,
            threshold_pct,
        )
    )
    return PrefixIndex(
        threshold_pct, store(documents), members, store(_build_postings(members))
    )


def find_similar_pairs(index: PrefixIndex) -> DataFrame:
    """Return all similar representative pairs: `doc_id` < `other_id`, `intersection` and `union`.

    Together with the mapping in `index.documents`, this is the full self-join. The number of pairs
    is quadratic in the size of a near-duplicate cluster; `cluster_documents` avoids listing them.
    """
    candidates = _join_candidate_postings(
        index.postings, index.postings, index.percent
    ).where("a.group <= b.group")
    group_pairs = candidates.selectExpr("a.group", "b.group AS other_group").distinct()
    pairs = _expand_group_pairs(group_pairs, index.members).where(
        "group != other_group OR doc_id < other_id"
    )
    ordered_pairs = pairs.selectExpr(
        "least(doc_id, other_id)", "greatest(doc_id, other_id)"
    )
    return _verified(ordered_pairs.toDF("doc_id", "other_id"), index)


def cluster_documents(index: PrefixIndex) -> DataFrame:
    """Return `index.documents` with `component_id`, the minimum id in each connected component.

    Edges within a component are redundant, so each group is first compared with one leader group
    per prefix shingle, which merges a near-duplicate cluster at linear cost. The remaining
    candidate pairs are expanded only if they still span different components.
    """
    leader_edges = contract_to_stars(
        _verified(_pairs_with_leaders(index), index)["doc_id", "other_id"]
    )
    labeled_members = _merge_components(
        index.members.selectExpr("doc_id", "group", "doc_id AS class"), leader_edges
    )
    # Add the component to the group key so that no group spans multiple components.
    labeled_members = store(
        labeled_members.selectExpr(
            "doc_id", "class", "struct(group AS id, class) AS group"
        )
    )

    pairs = _expand_group_pairs(
        _cross_component_group_pairs(index, labeled_members), labeled_members
    ).selectExpr(
        "doc_id", "other_id", "group.class", "other_group.class AS other_class"
    )
    remaining_edges = contract_to_stars(_verified(pairs, index)["class", "other_class"])
    components = _merge_components(labeled_members, remaining_edges).selectExpr(
        "doc_id AS representative_id", "class"
    )
    clustered = join_skewed_summary(
        index.documents, components.distinct(), "representative_id", "left"
    )
    return clustered.selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(class, representative_id) AS component_id",
        "representative_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    Rows with the same id are deduplicated by keeping the one whose text sorts last (nulls first).
    Rows with a null id are always kept.
    """
    clusters = cluster_documents(index_documents(docs, shingle_size, threshold_pct))
    duplicate_ids = store(
        clusters.groupBy("doc_id")
        .agg(
            F.count("*").alias("rows"), F.expr("any(doc_id != component_id) AS is_copy")
        )
        .where("is_copy OR rows > 1")
    )
    packed_docs = docs.selectExpr("doc_id", "struct(*) AS doc")
    unique_docs = packed_docs.join(duplicate_ids, "doc_id", "left_anti")
    deduplicated_docs = (
        packed_docs.join(
            store(duplicate_ids.where("NOT is_copy")), "doc_id", "left_semi"
        )
        .groupBy("doc_id")
        .agg(F.expr("max_by(doc, struct(doc.text)) AS doc"))
    )
    return unique_docs.union(deduplicated_docs).select("doc.*")


def shingle_sets(texts: list[str], shingle_size: int) -> Sequences:
    """Return each text's distinct shingle hashes in ascending order."""
    word_hashes = split_on_whitespace(texts).hashes
    sets = []
    for ngram_hashes in Sequences(
        hash_rows(word_hashes.ngrams(shingle_size)), word_hashes.offsets
    ):
        shingles = np.sort(ngram_hashes[min(shingle_size, len(ngram_hashes)) - 1 :])
        sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return Sequences.of(sets)


def _set_digests(sets: Sequences) -> np.ndarray:
    """Return a 128-bit digest of each set, split across two int64 rows."""
    digests = b"".join(blake2b(shingles, digest_size=16).digest() for shingles in sets)
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _max_missing_shingles(threshold_pct: int) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    return F.expr(f"size * {100 - threshold_pct} DIV 100")


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold_pct: int
) -> Column:
    return 100 * overlap >= threshold_pct * (total_size - overlap)


def _prune_unmatchable_sets(
    texts: DataFrame, representatives: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return the representative ids left after pruning sets with too many unique shingles to match.

    Most texts consist almost entirely of shingles found in no other set, and a hash range slightly
    wider than the allowed missing fraction is enough to rule them out. Only that range is shuffled;
    sets that it cannot rule out remain candidates.
    """
    range_end = int(min(1.4 * (100 - threshold_pct) / 100, 1) * 2**32)

    def sample_shingles(chunk: list[str]) -> list:
        sets = shingle_sets(chunk, shingle_size)
        return [
            _set_digests(sets)[0],
            sets.where(sets.values >> 32 < range_end).to_arrow(),
        ]

    unique_counts = (
        annotate(
            texts.select("text"), sample_shingles, "owner long, shingles array<long>"
        )
        .selectExpr("owner", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.min("owner").alias("set_hash"), F.max("owner").alias("last_owner"))
        .where("set_hash = last_owner")
        .groupBy("set_hash")
        .count()
    )
    set_stats = representatives.join(unique_counts, "set_hash", "left").fillna(
        0, "count"
    )
    return store(
        set_stats.where(
            F.col("count") <= _max_missing_shingles(threshold_pct)
        ).selectExpr("lowest AS doc_id")
    )


def _members(texts: DataFrame, shingle_size: int, threshold_pct: int) -> DataFrame:
    """Sort each set by shingle frequency and compute its prefix and group key.

    Shingles unique to a set sort first, and only their count is stored, in `own`.
    """

    def extract_shingles(chunk: list[str]) -> list:
        sets = shingle_sets(chunk, shingle_size)
        return [_set_digests(sets)[0], sets.lengths, sets.to_arrow()]

    sets = annotate(
        texts, extract_shingles, "set_hash long, size long, shingles array<long>"
    )
    shingles = store(sets.drop("text")).withColumn("shingle", F.explode("shingles"))
    frequencies = store(shingles.groupBy("shingle").count().where("count > 1"))
    sorted_sets = (
        shingles.join(frequencies, "shingle")
        .groupBy("doc_id", "set_hash", "size")
        .agg(F.expr("sort_array(collect_list(struct(count, shingle))) AS ranked"))
        .selectExpr(
            "doc_id",
            "size",
            "ranked[0].count AS rarest",
            "array_distinct(ranked.shingle) AS shared",
        )
        .withColumn("own", F.expr("size - size(shared)"))
        .where(F.col("own") <= _max_missing_shingles(threshold_pct))
    )
    prefix = F.slice(
        "shared",
        1,
        (_max_missing_shingles(threshold_pct) + 1 - F.col("own")).cast("int"),
    )
    return sorted_sets.withColumn("prefix", prefix).withColumn(
        "group", F.xxhash64("size", "prefix")
    )


def _build_postings(members: DataFrame) -> DataFrame:
    groups = members.groupBy("group", "size", "own", "rarest", "prefix")
    return (
        groups.agg(F.min("doc_id").alias("first"))
        .selectExpr("*", "posexplode(prefix) AS (place, shingle)")
        .withColumn("reach", F.expr("size - own - place"))
        .drop("prefix", "place")
    )


def _join_candidate_postings(
    left: DataFrame, right: DataFrame, threshold_pct: int
) -> DataFrame:
    """Join postings on `shingle`, aliased as `a` and `b`, and apply the positional filter.

    A pair passes if it could meet the threshold, assuming this is its first shared shingle.
    """
    can_match = _meets_jaccard_threshold(
        F.least("a.reach", "b.reach"), F.expr("a.size + b.size"), threshold_pct
    )
    return left.alias("a").join(right.alias("b"), "shingle").where(can_match)


def _pairs_with_leaders(index: PrefixIndex) -> DataFrame:
    """Pair each member with the minimum id of its own group and of each prefix shingle's leader.

    A shingle's leader is the group with the smallest fraction of rarer shingles. In a cluster of
    near duplicates, this is the original document.
    """
    priority = F.expr(
        "struct(reach / size AS share, -own AS commonness, rarest, first, size, reach)"
    )
    leaders = index.postings.groupBy("shingle").agg(F.max(priority).alias("leader"))
    leader_matches = _join_candidate_postings(
        index.postings, store(leaders.select("shingle", "leader.*")), index.percent
    )
    candidates = leader_matches.select("a.group", "b.first").union(
        index.postings.select("group", "first")
    )
    pairs = join_skewed_summary(index.members, candidates.distinct(), "group").where(
        "doc_id != first"
    )
    return pairs.selectExpr("doc_id", "first AS other_id")


def _cross_component_group_pairs(
    index: PrefixIndex, labeled_members: DataFrame
) -> DataFrame:
    """Return the group pairs that span different components and pass the filters.

    At least one side of such a pair is outside the shingle's largest component. Probing only from
    that side avoids generating all the pairs within the largest component.
    """
    group_components = (
        labeled_members.select("group.id", "group.class")
        .distinct()
        .toDF("group", "class")
    )
    postings = store(
        join_skewed_summary(index.postings, group_components, "group").drop(
            "own", "rarest", "first"
        )
    )
    largest_components = (
        postings.groupBy("shingle", "class")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("max(struct(count, class)).class AS largest"),
            F.count("*").alias("classes"),
        )
        .where("classes > 1")
    )
    candidates = store(join_skewed_summary(postings, largest_components, "shingle"))
    return (
        _join_candidate_postings(
            candidates.where("class != largest"), candidates, index.percent
        )
        .where("b.class = b.largest OR a.class < b.class")
        .selectExpr(
            "struct(a.group AS id, a.class) AS group",
            "struct(b.group AS id, b.class) AS other_group",
        )
        .distinct()
    )


def _expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    ids = members.select("group", "doc_id")
    return group_pairs.join(ids, "group").join(
        ids.toDF("other_group", "other_id"), "other_group"
    )


def _verified(pairs: DataFrame, index: PrefixIndex) -> DataFrame:
    """Keep (`doc_id`, `other_id`) pairs that meet the threshold; add `intersection` and `union`."""
    sets = index.members.select("doc_id", "size", "shared")
    other_sets = sets.toDF("other_id", "other_size", "other_shared")
    overlap = F.col("intersection")
    total_size = F.expr("size + other_size")
    return (
        pairs.join(sets, "doc_id")
        .join(other_sets, "other_id")
        .withColumn(
            "intersection",
            F.expr("bigint(size(array_intersect(shared, other_shared)))"),
        )
        .where(_meets_jaccard_threshold(overlap, total_size, index.percent))
        .select(*pairs.columns, overlap, (total_size - overlap).alias("union"))
    )


def _merge_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each `class` with the minimum component id it is connected to."""
    joined = rows.join(edges.selectExpr("high AS class", "low"), "class", "left")
    return joined.withColumn("class", F.coalesce("low", "class")).drop("low")
