"""Test the language, quality and toxicity classifiers on held-out data and edge cases."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_documents, generate_text, read, table
from tests.support import make_df, rows
from tillhouse.llm import language, quality, queries, toxicity

SYLLABLES = {
    "soft": "la le li lo na ne mi",
    "hard": "krat zug dorf pisch tur",
    "greek": "κα ρι μο τε",
}


@pytest.fixture(scope="module")
def identifier(spark):
    langs = [*SYLLABLES] * 30
    texts = [generate_text(n, 5 + n, SYLLABLES[lang]) for n, lang in enumerate(langs)]
    docs = documents(
        spark, [*texts, "unlabelled", None, "123"], lang=[*langs, None, "x", "y"]
    )
    return language.fit_language_identifier(docs)


def test_accepts_known_languages_and_rejects_unknown_language(spark, identifier):
    texts = [
        generate_text(999, 40, syllables).upper()
        for syllables in [*SYLLABLES.values(), "wy qx vb jo"]
    ]
    predictions = table(
        language.identify_languages(documents(spark, texts), identifier)
    )

    assert list(predictions.lang_pred[:3]) == list(SYLLABLES)
    assert predictions.score[:3].min() > 0.9
    assert list(predictions.rejected) == [False, False, False, True]
    assert predictions.lang_pred[3] in SYLLABLES


def test_texts_without_letters_have_undetermined_language(spark, identifier):
    docs = edge_case_documents(spark)
    predictions = table(language.identify_languages(docs, identifier))

    assert list(predictions.lang_pred == "und") == [True] * 4 + [False] * 5
    assert predictions.rejected[:4].all() and not predictions.score[:4].any()
    assert predictions.score.between(0, 1).all() and set(predictions["odd.`name"]) == {
        "mine"
    }
    assert language.drop_rejected(docs, identifier).columns == docs.columns


def test_untrained_identifier_predicts_undetermined_language(spark):
    untrained = language.fit_language_identifier(documents(spark, [], lang=[]))
    predictions = language.identify_languages(documents(spark, ["words"]), untrained)
    assert rows(predictions.drop("text")) == [(0, "und", 0.0, None, True)]
    assert language.identify_languages(documents(spark, []), untrained).isEmpty()


def test_identifier_fits_one_text_per_language_and_breaks_ties_by_name(spark):
    docs = documents(
        spark, ["same words", "same words", "ganz anders"], lang=["b", "a", "c"]
    )
    predictions = language.identify_languages(
        docs, language.fit_language_identifier(docs)
    )
    assert rows(predictions, "lang_pred", "rejected") == [
        ("a", False),
        ("a", False),
        ("c", False),
    ]


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = table(queries.document_languages(spark, medium_dir)).merge(
        read(medium_dir, "documents")
    )
    held_out = predictions[predictions.held_out]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.rejected.mean() < 0.01


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.7), (queries.toxicity_scores, "toxic", 0.3)],
)
def test_predicts_held_out_labels_without_label_leakage(
    spark, medium_dir, tmp_path, query, label, threshold
):
    scored = table(query(spark, medium_dir).orderBy("doc_id"))
    labels = read(medium_dir, "labels")
    held_out = scored[scored.held_out].merge(labels)

    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.8
    assert (scored.predicted == (scored.score >= threshold)).all()

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    read(medium_dir, "documents")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    np.testing.assert_allclose(
        table(query(spark, str(tmp_path)).orderBy("doc_id")).score, scored.score
    )


def test_ranker_trained_on_adjacent_pairs_ranks_unseen_texts(spark):
    def make_caps_text(seed, rate):
        rng = random.Random(seed)
        return " ".join(
            w.upper() if rng.random() < rate else w
            for w in generate_text(seed, 300).split()
        )

    docs = documents(spark, [make_caps_text(n, n % 5 / 4) for n in range(100)])
    pairs = [(n, n + 1) for n in range(99) if n % 5 < 4] + [(None, 1), (1, 999), (3, 3)]
    ranker = quality.fit_ranker(docs, make_df(spark, "preferred_id other_id", pairs))

    strengths = ranker.strengths([make_caps_text(500 + n, n / 4) for n in range(5)])
    assert (np.diff(strengths) < 0).all()
    scored = table(
        quality.cut_at_quantile(
            quality.rank_documents(edge_case_documents(spark), ranker), 0.5
        )
    )
    assert (
        len(scored) == 9
        and scored.score.between(0, 1).all()
        and scored.score[0] == scored.score[1]
    )


@pytest.mark.parametrize(
    ("share", "dropped"), [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1, 10)]
)
def test_quantile_cutoff_keeps_ties(spark, share, dropped):
    ranked_df = make_df(
        spark, "strength", [[n] for n in (-3, -2, 1, 1, 1, 4, 5, 6, 7, 8)]
    )
    predictions = rows(
        quality.cut_at_quantile(ranked_df, share), "strength", "predicted"
    )
    assert [label for _, label in predictions] == [0] * dropped + [1] * (10 - dropped)


def test_all_documents_pass_quality_filter_without_labels(spark):
    docs = edge_case_documents(spark)
    labels = make_df(spark, "doc_id quality", [(1, None), (None, 0)])
    ranked_df = quality.rank_documents(
        docs, quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    )

    assert quality.best_share_to_drop(ranked_df, labels) == 0
    assert (
        rows(quality.cut_at_quantile(ranked_df, 0), "strength", "predicted")
        == [(0, 1)] * 9
    )
    assert quality.cut_at_quantile(ranked_df.limit(0), 0.5).isEmpty()


def test_toxicity_generalizes_from_stems_without_overfitting_to_duplicates(spark):
    # "grumble" is a placeholder for a toxic word.
    def make_toxic_text(seed, suffix):
        return f" grumble{suffix} ".join(
            generate_text(10 * seed + part, 30) for part in range(4)
        )

    near_duplicates = [
        f"{make_toxic_text(0, '')} harmless aside {generate_text(n, 3)}"
        for n in range(20)
    ]
    texts = [
        *near_duplicates,
        *(make_toxic_text(n, "s") for n in range(1, 21)),
        *(generate_text(-n, 120) for n in range(300, 400)),
    ]
    labels = make_df(
        spark, "doc_id toxic", [(n, int(n < 40)) for n in range(len(texts))]
    )
    model = toxicity.fit_toxicity_model(documents(spark, texts), labels)

    held_out_df = documents(
        spark,
        [
            make_toxic_text(77, "R!!"),
            generate_text(999, 120),
            f"{generate_text(998, 60)} aside",
        ],
    )
    assert rows(toxicity.score_toxicity(held_out_df, model), "doc_id", "predicted") == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]
    scored = table(toxicity.score_toxicity(edge_case_documents(spark), model))
    assert (
        len(scored) == 9
        and scored.score.between(0, 1).all()
        and not scored.log_ratio[:4].any()
    )
    assert not scored.predicted.any()
    assert toxicity.score_toxicity(held_out_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(0, 0), (1, 0), (2, None)], 1 / 4)]
)
def test_toxicity_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = documents(spark, ["one", "two", None])
    model = toxicity.fit_toxicity_model(docs, make_df(spark, "doc_id toxic", labels))
    assert list(table(toxicity.score_toxicity(docs, model)).score) == pytest.approx(
        [score] * 3
    )
