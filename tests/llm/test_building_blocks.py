"""Test hashing, tokenization, Kneser-Ney, edit distance and boosting against reference results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, split_words
from tests.support import make_df, rows
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.edit_distance import find_closest_passage
from tillhouse.llm.frames import sample_texts
from tillhouse.llm.hashing import SortedHashIndex
from tillhouse.llm.kneser_ney import KneserNeyModels
from tillhouse.llm.text import (
    Sequences,
    extract_letters,
    plain_words,
    split_on_whitespace,
    text_chunks,
)
from tillhouse.llm.toxicity import shared_backoff_counts

property_test_settings = settings(deadline=None, database=None, derandomize=True)
hashes = st.lists(st.integers(0, 2**64 - 1))


@property_test_settings
@given(hashes, hashes)
def test_sorted_hash_index_finds_only_indexed_keys(keys, probes):
    keys = sorted(set(keys))
    positions = SortedHashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probes, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probes
    ]


@property_test_settings
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0\x00\U0001f600", max_size=20), max_size=5)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_on_whitespace(texts).hashes
    expected = [split_words(text) for text in texts]
    assert actual.lengths.tolist() == [len(words) for words in expected]
    pairs = set(zip(sum(expected, []), actual.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_plain_words_ignores_case_and_punctuation_and_tracks_offsets():
    text = "İs it 42, Déjà-vu? 漢字x"
    words = plain_words([text, "is IT 42 déjà vu 漢 字 x"])
    assert words.hashes[0].tolist() == words.hashes[1].tolist()
    spans = zip(words.starts[:8], words.ends[:8])
    assert [
        text[start:end] for start, end in spans
    ] == "İs it 42 Déjà vu 漢 字 x".split()


def test_text_chunks_cover_all_rows_and_replace_invalid_utf8():
    column = pa.array([b"abc", None, b"\xff", b"defgh", b"i"]).view(pa.string())
    assert list(text_chunks(column, size=5)) == [
        (slice(0, 2), ["abc", ""]),
        (slice(2, 4), ["\ufffd", "defgh"]),
        (slice(4, 5), ["i"]),
    ]


def kneser_ney(counts, ngram, alphabet_size):
    """Compute the interpolated Kneser-Ney probability using the recursive definition."""
    if not ngram:
        return 1 / (alphabet_size + 1)
    p_lower = kneser_ney(Counter(seen[1:] for seen in counts), ngram[1:], alphabet_size)
    next_counts = [count for seen, count in counts.items() if seen[:-1] == ngram[:-1]]
    if not next_counts:
        return p_lower
    n1, n2 = (list(counts.values()).count(count) + 1 for count in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0) + discount * len(next_counts) * p_lower
    ) / sum(next_counts)


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_kneser_ney_tables_match_recursive_definition(monkeypatch, block):
    monkeypatch.setattr("tillhouse.llm.kneser_ney._SYMBOLS_AT_ONCE", block)
    classes = [extract_letters(["abab cab", "", "ba"]), extract_letters(["cdc dd a"])]
    models = KneserNeyModels(classes, 3)
    texts = extract_letters(["abc dax", "", "z"])

    for column, training in enumerate(classes):
        counts = Counter(map(tuple, training.ngrams(3).tolist()))
        log_probs = [
            np.log(kneser_ney(counts, tuple(ngram), 5))
            for ngram in texts.ngrams(3).tolist()
        ]
        expected = texts.sum(np.array(log_probs))
        np.testing.assert_allclose(
            models.log_likelihoods(texts)[:, column], expected, rtol=1e-5
        )


@pytest.mark.parametrize("options", [{}, {"discounting": shared_backoff_counts}])
@pytest.mark.parametrize("context", [(0, 0), (1, 2), (9, 2), (9, 9)])
def test_kneser_ney_probabilities_sum_to_one(options, context):
    rng = np.random.default_rng(1)
    classes = [Sequences.of([rng.integers(1, high, 300, np.uint32)]) for high in (5, 8)]
    ngrams = np.array([(*context, symbol) for symbol in range(1, 9)], np.uint32)
    log_probs = KneserNeyModels(classes, 3, **options).log_probabilities(ngrams)
    np.testing.assert_allclose(np.exp(log_probs).sum(axis=0), 1, rtol=1e-5)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_token in enumerate(source, start=1):
        prev_row, row = row, [i]
        for target_token, diagonal, up in zip(target, prev_row, prev_row[1:]):
            row.append(
                min(diagonal + (source_token != target_token), up + 1, row[-1] + 1)
            )
    return row[-1]


@property_test_settings
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=8),
    st.lists(st.integers(0, 3), max_size=12),
)
def test_closest_passage_minimizes_edit_distance(pattern, words):
    distance, start, end = find_closest_passage(pattern, words)
    passages = [words[a:b] for b in range(len(words) + 1) for a in range(b + 1)]
    assert distance == min(edit_distance(pattern, passage) for passage in passages)
    assert distance == edit_distance(pattern, words[start:end])


def test_boosted_trees_learn_feature_interaction_and_match_sql_margins(spark):
    features = np.random.default_rng(2).random((1500, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostedTrees.fit(
        features[:1000], labels[:1000].astype(float), trees=15, depth=3
    )

    margins = model.margins(features[1000:])
    assert np.mean((margins > 0) == labels[1000:]) > 0.96
    held_out_df = spark.createDataFrame(pa.table(dict(zip("abc", features[1000:].T))))
    np.testing.assert_allclose(
        [row[0] for row in held_out_df.selectExpr(model.sql("abc")).collect()], margins
    )


def test_training_samples_are_bounded_balanced_and_deduplicated(spark):
    texts = [generate_text(n, 20) for n in range(300)] + [generate_text(0, 20)] * 150
    labels = make_df(spark, "doc_id label", [(n, int(0 < n < 6)) for n in range(450)])

    sample = rows(sample_texts(documents(spark, texts), labels, max_chars=10_000))

    assert len(set(sample)) == len(sample)
    assert 3_000 < sum(len(text) for text, label in sample if label == 0) <= 5_000
    assert {text for text, label in sample if label == 1} == set(texts[1:6])
    assert (
        rows(sample_texts(documents(spark, texts).repartition(5), labels, 10_000))
        == sample
    )
