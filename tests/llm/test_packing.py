"""Test that packing round-trips token ids and matches a reference deficit round-robin order."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    generate_text,
    read,
    table,
)
from tests.support import rows
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    CREDIT_PER_TOKEN,
    RoundRobinSchedule,
    assemble_windows,
    pack_documents,
)
from tillhouse.llm.tokens import Vocabulary

FRAGMENTS = [
    *"aZéİßǅΣ.,!'1 \n\x1c\xa0\u0301\u030c漢\U0001f600",
    "J",
    "'s",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def unpacked(parts):
    return np.frombuffer(b"".join(parts), "<u4").tolist()


def assert_gapless(pieces, window_size):
    ordered = pieces.sort_values(["sequence_id", "offset"])
    global_offsets = ordered.sequence_id * window_size + ordered.offset
    assert list(global_offsets) == list(ordered.length.cumsum() - ordered.length)
    assert (
        ordered.length.min() > 0
        and (ordered.offset + ordered.length).max() <= window_size
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, database=None, derandomize=True, max_examples=30)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=20))
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, texts):
    encoder = Vocabulary(
        Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text("utf-8")
    ).encoder
    assert list(map(encoder.encode, texts)) == list(map(encoder.encode_whole, texts))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(0, 9)), min_size=1, max_size=5)
)
def test_schedule_matches_reference_deficit_round_robin(queues):
    lengths, weights = np.array(queues).T
    schedule = RoundRobinSchedule.over(lengths, weights, window=7)

    expected = []
    remaining = lengths.copy()
    deficits = np.zeros_like(lengths)
    for quanta in np.repeat(
        schedule.quanta[:-1], np.diff(schedule.first_rounds), axis=0
    ):
        deficits += quanta
        for queue in range(len(queues)):
            while remaining[queue] and deficits[queue] >= CREDIT_PER_TOKEN:
                expected.append(queue)
                remaining[queue] -= 1
                deficits[queue] -= CREDIT_PER_TOKEN

    queue, offsets, sizes = schedule.turns(
        np.arange(len(queues)), np.zeros_like(lengths), lengths
    )
    assert not remaining.any() and sizes.sum() == len(expected)
    assert all(
        expected[offset : offset + size] == [q] * size
        for q, offset, size in zip(queue, offsets, sizes)
    )


def test_windows_match_target_mixture_until_a_source_is_exhausted(spark):
    sources = ["books", "code", "web", "unnamed"] * 30
    docs = documents(
        spark, [generate_text(n, 40) for n in range(120)], source=sources
    ).repartition(5)
    mixture = {"books": 5, "code": 1, "web": 3}

    pieces = table(
        pack_documents(docs, queries.tokenizer_file(), window=128, mixture=mixture)
    )

    assert_gapless(pieces, 128)
    token_counts = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    mixed = token_counts[list(mixture)][
        : token_counts.books.to_numpy().nonzero()[0].max() - 1
    ]
    errors = mixed - [128 * weight / 9 for weight in mixture.values()]
    assert len(mixed) > 30
    assert errors.abs().max(axis=None) < 3 and errors.cumsum().abs().max(axis=None) < 3
    assert (
        token_counts.unnamed > 0
    ).idxmax() >= token_counts.code.to_numpy().nonzero()[0].max()


@pytest.mark.parametrize(
    "sources",
    [
        ["large"] * 25 + [None, *map(str, range(49))],
        [str(n) for n in range(70) for _ in range(1 + n % 3)],
        ["large"] * 30 + ["other"] * 19 + ["small"],
    ],
    ids=["one large", "all small", "one small"],
)
def test_small_sources_track_target_share_without_fragmenting(
    spark, ids_of, many_tasks, sources
):
    texts = [generate_text(n, 12) for n in range(8 * len(sources))]
    docs = documents(spark, texts, source=sources * 8).repartition(2)

    pieces = table(
        pack_documents(docs, queries.tokenizer_file(), window=256, least_run=16)
    )

    assert_gapless(pieces, 256)
    ordered = pieces.sort_values(["sequence_id", "offset"]).fillna({"source": ""})
    assert list(ordered.groupby("doc_id").token_ids.agg(unpacked)) == list(
        map(ids_of, texts)
    )
    cum_tokens = ordered.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    ).cumsum()
    targets = np.outer(
        cum_tokens.sum(axis=1), cum_tokens.iloc[-1] / pieces.length.sum()
    )
    assert (cum_tokens - targets).abs().max(axis=None) < 2 * 16
    assert ordered.groupby("source").length.mean().min() > 16 / 2


def test_packs_edge_case_rows_and_many_small_sources_without_token_loss(spark, ids_of):
    small_docs = documents(
        spark, ["tiny"] * 40, doc_id=range(100, 140), source=map(str, range(40))
    )
    docs = edge_case_documents(spark).unionByName(small_docs, allowMissingColumns=True)

    pieces = table(pack_documents(docs, queries.tokenizer_file()))

    assert_gapless(pieces, 4096)
    assert pieces.length.sum() == sum(
        len(ids_of(row.text)) for row in docs.select("text").collect()
    )
    ids_by_doc = pieces.sort_values("start").groupby("doc_id").token_ids.agg(unpacked)
    assert list(ids_by_doc.iloc[: len(EDGE_CASE_TEXTS)]) == [
        ids_of(text) for text in EDGE_CASE_TEXTS
    ]
    assert pack_documents(docs.limit(0), queries.tokenizer_file()).isEmpty()


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0)])
def test_partial_window_is_padded_unless_length_is_power_of_two(
    spark, ids_of, words, padding
):
    text = "the " * words
    pieces_df = pack_documents(
        documents(spark, [text], source=["web"]), queries.tokenizer_file(), window=8
    )
    windows = rows(assemble_windows(pieces_df, window=8, pad_id=300))
    assert unpacked(ids for _, _, ids in windows) == ids_of(text) + [300] * padding


def test_pieces_cover_every_corpus_document(spark, sample_dir, ids_of):
    pieces = table(queries.packed_pieces(spark, sample_dir))

    assert_gapless(pieces, 4096)
    for doc in read(sample_dir, "documents").itertuples():
        ids, doc_pieces = (
            np.array(ids_of(doc.text), "<u4"),
            pieces[pieces.doc_id == doc.doc_id],
        )
        doc_pieces = doc_pieces.sort_values("start")
        assert [*doc_pieces.start, len(ids)] == [0, *doc_pieces.length.cumsum()]
        assert set(doc_pieces.doc_tokens) == {len(ids)}
        assert list(doc_pieces.ids_crc32) == [
            zlib.crc32(part) for part in np.split(ids, doc_pieces.start[1:])
        ]
