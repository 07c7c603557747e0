"""Tests for co-trained quality scoring, evaluated on held-out documents."""

import random

import numpy as np
import pytest

from seqledger.llm import view_model
from seqledger.llm.corpus import read_table
from seqledger.llm.quality import score_quality
from seqledger.llm.view_model import FeatureView, fit_calibrated, sigmoid
from tests.llm.corpora import (
    get_texts_by_id,
    frame,
    random_words,
    collect_by_doc_id,
    make_rows_with_edge_cases,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_accurately(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    scores_df = score_quality(docs_df, labels_df.where("doc_id % 4 > 0"), exchanges=1)
    assert scores_df.count() == docs_df.count()
    held_out = scores_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id").collect()
    assert (
        np.mean([row.keep for row in held_out if row.quality and not row.toxic]) > 0.99
    )
    assert np.mean([row.keep for row in held_out if not row.quality]) < 0.02
    assert np.mean([row.keep for row in held_out if row.toxic]) < 0.1


def test_metadata_view_learns_unlabelled_source_from_text_pseudo_labels(spark):
    rng, rows = random.Random(9), []
    for doc_id in range(600):
        is_spam = doc_id % 2
        source = ["journal", "farm"][is_spam] + (
            "" if doc_id < 200 else " without labels"
        )
        # Synthetic spam is uppercase text with exclamation marks.
        text = (
            "!! ".join(random_words(rng, 60)).upper()
            if is_spam
            else " ".join(random_words(rng, 60))
        )
        rows.append((doc_id, text, "en", source, 300))
    docs_df = frame(spark, rows, DOCS_SCHEMA)
    labels_df = frame(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    before, after = (
        collect_by_doc_id(
            score_quality(docs_df, labels_df, exchanges=n), "metadata_score"
        )
        for n in (0, 2)
    )
    assert before[598] == before[599] == (pytest.approx(0.5, abs=0.1),)
    assert after[598][0] > 0.9 and after[599][0] < 0.1


def test_text_view_learns_unlabelled_vocabulary_from_metadata_pseudo_labels(
    spark, caplog
):
    # Synthetic pages: the source predicts the class, and unlabelled pages use a disjoint vocabulary.
    texts = ["lemma proof", "bonus prize", "orbit comet", "cheap pills"]
    rows = [
        (n, texts[n % 2 + 2 * (n >= 200)], "en", ["journal", "farm"][n % 2], 11)
        for n in range(600)
    ]
    docs_df = frame(spark, rows, DOCS_SCHEMA)
    labels_df = frame(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    with caplog.at_level("INFO", "seqledger.llm.quality"):
        before, after = (
            collect_by_doc_id(
                score_quality(docs_df, labels_df, exchanges=n), "text_score"
            )
            for n in (0, 9)
        )
    assert before[598] == before[599] == (pytest.approx(0.5, abs=0.1),)
    assert after[598][0] > 0.9 and after[599][0] < 0.1
    logged_rounds = [
        record.args
        for record in caplog.records
        if record.name == "seqledger.llm.quality"
    ]
    assert [
        (round_num, n_from_metadata) for round_num, _, n_from_metadata in logged_rounds
    ] == [(1, 200), (2, 200), (3, 0)]


def test_every_informative_token_gets_a_weight():
    tokens = np.arange(500, dtype=np.int32).repeat(40)
    view = FeatureView.of([[0.0]] * len(tokens), [token.tobytes() for token in tokens])
    labels = tokens < 250
    model = fit_calibrated(view, labels, trusted=np.ones(len(tokens), bool))
    assert len(model.tokens) == 500
    assert ((model.log_odds(view) > 0) == labels).all()


def test_sparse_fit_matches_newtons_method_on_dense_matrix():
    rng = np.random.default_rng(12)
    numeric_features = rng.normal(size=(1500, 3))
    token_mask = rng.random((1500, 40)) < 0.2
    dense = np.hstack([np.ones((1500, 1)), numeric_features, token_mask])
    labels = rng.random(1500) < sigmoid(dense @ rng.normal(size=44))
    expected = np.zeros(44)
    for _ in range(30):
        p = sigmoid(dense @ expected)
        hessian = dense.T * (p * (1 - p)) @ dense + 0.1 * np.eye(44)
        expected -= np.linalg.solve(hessian, dense.T @ (p - labels) + 0.1 * expected)
    view = FeatureView.of(
        numeric_features,
        [np.flatnonzero(row).astype(np.int32).tobytes() for row in token_mask],
    )
    design_matrix = view_model._DesignMatrix.of(view, np.arange(40))
    actual = view_model._fit_logistic_regression(design_matrix, labels.astype(float))
    assert actual == pytest.approx(expected, abs=0.03)


def test_handles_edge_case_documents_and_labels(spark):
    rng = random.Random(10)
    texts = [
        " ".join(random_words(rng, 80) if n % 2 else random_words(rng, 1) * 80)
        for n in range(60)
    ]
    rows = make_rows_with_edge_cases(texts)
    labels = [(doc_id, i % 2) for i, (doc_id, _) in enumerate(rows[:40])]
    labels += [(None, 1), (10**9, 0), (rows[5][0], 0), (rows[41][0], None), labels[0]]
    docs_df = frame(spark, [(*row, None, None, None) for row in rows], DOCS_SCHEMA)
    scores_df = score_quality(
        docs_df, frame(spark, labels, LABELS_SCHEMA), max_labelled=30, exchanges=1
    )
    actual = collect_by_doc_id(scores_df, "keep", "toxic_score")
    texts_by_id = get_texts_by_id(rows)
    assert actual.keys() == texts_by_id.keys()
    assert [actual[doc_id] for doc_id, _ in rows[:60]] == [
        (False, None),
        (True, None),
    ] * 30
    assert not any(
        actual[doc_id][0] for doc_id, text in texts_by_id.items() if not text.strip()
    )


def test_rejects_only_blank_documents_when_labels_are_empty(spark):
    docs_df = frame(
        spark, [(1, "words", "en", "web", 5), (2, None, None, None, -1)], DOCS_SCHEMA
    )
    scores_df = score_quality(docs_df, frame(spark, [], LABELS_SCHEMA))
    assert collect_by_doc_id(scores_df, "keep", "quality_score") == {
        1: (True, None),
        2: (False, None),
    }


def test_uninformative_view_predicts_base_rate():
    rng = np.random.default_rng(11)
    tokens = [
        rng.choice(500, 30, replace=False).astype(np.int32).tobytes()
        for _ in range(2000)
    ]
    view = FeatureView.of(rng.normal(size=(2000, 5)), tokens)
    labels = rng.random(2000) < 0.8
    model = fit_calibrated(view, labels, trusted=np.ones(2000, bool))
    assert sigmoid(model.log_odds(view)) == pytest.approx(0.8, abs=0.06)
