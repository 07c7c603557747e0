"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses only text features, the other only page metadata. Both start from the same
labels. In each round they score all unlabelled documents, and each adds its most confident
predictions to the other's training set as pseudo-labels. The final score multiplies their
calibrated odds.

Candidates are ranked separately for each classifier, so the weaker one also contributes. To keep
its errors from propagating, a pseudo-label is accepted only if the combined prediction of both
views is confident.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from seqledger.llm.quality_views import VIEW_COLUMNS, build_feature_views
from seqledger.llm.tasks import Rows, map_rows
from seqledger.llm.view_model import (
    FeatureView,
    ViewClassifier,
    prior_log_odds,
    fit_calibrated,
    sigmoid,
)
from seqledger.llm.workspace import Materializer, stored, workspace

_TEXT, _PAGE = _SIDES = (0, 1)
_QUALITY, _TOXIC = _TARGETS = ("quality", "toxic")
_ROUND_LOG_FORMAT = (
    "exchange %d: %d lessons from the text view, %d from the metadata view"
)

_log = logging.getLogger(__name__)


class _PseudoLabel(NamedTuple):
    """A document's pseudo-label for ``target``, predicted by the classifier of view ``teacher``."""

    target: str
    teacher: int
    label: bool
    views: Sequence


class _ClassifierPair(NamedTuple):
    """The text and metadata classifiers for one target, and the prior log-odds both include."""

    models: tuple[ViewClassifier, ViewClassifier]
    base: float

    def log_odds(self, views: Sequence[FeatureView]) -> list[np.ndarray]:
        """Return the combined log-odds, counting the prior once, followed by those of each view."""
        per_view = [model.log_odds(view) for model, view in zip(self.models, views)]
        return [per_view[_TEXT] + per_view[_PAGE] - self.base, *per_view]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("source", "lang"),
    measures: Sequence[str] = ("n_chars",),
    max_labelled: int = 10_000,
    exchanges: int = 3,
    lessons_per_class: int = 100,
    confidence: float = 0.95,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``keep``, ``quality_score``, ``toxic_score`` and per-view scores for each ``doc_id``.

    ``labels`` holds a 0/1 ``quality`` label and an optional 0/1 ``toxic`` label for a subset of
    ``doc_id`` values. A separate pair of classifiers is trained for each target. A document is kept
    unless its quality probability is below ``threshold``, its toxicity probability is at least
    ``threshold``, or it is blank. ``text_score`` and ``metadata_score`` are the quality
    probabilities from the individual views. ``categories`` and ``measures`` name the categorical
    and numeric page metadata columns of ``docs``.

    Each classifier is trained on at most ``max_labelled`` labelled documents, sampled by id hash,
    plus up to ``lessons_per_class`` pseudo-labels per class and round, each with a probability of
    at least ``confidence``. Ties are broken by id hash. Co-training runs for up to ``exchanges``
    rounds, logs the number of pseudo-labels from each view, and stops early if a round produces
    none. Pseudo-label selection and scoring run over the full corpus.

    Null text is treated as blank, null metadata is treated as a regular value, and text length is
    unlimited. Labels that are null, conflicting or match no document are ignored. A target with
    fewer than two labels in either class is skipped: its scores are null and it filters out no
    documents. Ids are handled as described in ``seqledger.llm.corpus``.
    """
    with workspace(docs.sparkSession, "quality") as materialize:
        views = materialize(build_feature_views(docs, categories, measures))
        valid_labels = materialize(
            _resolve_labels(labels).join(views, "doc_id", "left_semi")
        )
        sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_labelled
        )
        examples = _collect_with_views(sample, views)
        pseudo_labels: list[_PseudoLabel] = []
        pairs = _fit_classifier_pairs(examples, pseudo_labels)
        labelled_ids = valid_labels.select("doc_id")
        for round_index in range(exchanges if pairs else 0):
            selected = _select_most_confident(
                views, labelled_ids, pairs, lessons_per_class, confidence, materialize
            )
            selected_rows = _collect_with_views(selected, views)
            counts_by_view = Counter(row.teacher for row in selected_rows)
            _log.info(
                _ROUND_LOG_FORMAT,
                round_index + 1,
                counts_by_view[_TEXT],
                counts_by_view[_PAGE],
            )
            if not selected_rows:
                break
            pseudo_labels += [
                _PseudoLabel(row.target, row.teacher, row.label, row.views)
                for row in selected_rows
            ]
            pairs = _fit_classifier_pairs(examples, pseudo_labels)
            labelled_ids = labelled_ids.unionByName(selected.select("doc_id"))
        scores = map_rows(
            views.select("doc_id", "blank", *VIEW_COLUMNS),
            partial(_score_documents, pairs),
            "doc_id long, blank boolean, quality_score double, toxic_score double,"
            " text_score double, metadata_score double",
        )
        is_low_quality = F.col("quality_score") < threshold
        is_toxic = F.col("toxic_score") >= threshold
        keep = ~F.coalesce(F.col("blank") | is_low_quality | is_toxic, F.lit(False))
        return stored(
            scores.select("doc_id", keep.alias("keep"), *scores.columns[2:]), "scores"
        )


def _resolve_labels(labels: DataFrame) -> DataFrame:
    """Return a boolean per ``doc_id`` and target, null on conflict. Drop ids left with no label."""
    label_exprs = {
        name: (
            F.col(name).cast("int") > 0
            if name in labels.columns
            else F.lit(None).cast("boolean")
        )
        for name in _TARGETS
    }
    consensus_exprs = [
        F.when(F.min(c) == F.max(c), F.min(c)).alias(name)
        for name, c in label_exprs.items()
    ]
    by_document = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *consensus_exprs
    )
    return by_document.dropna(how="all", subset=_TARGETS)


def _collect_with_views(small_df: DataFrame, views: DataFrame) -> list[Row]:
    """Join a small DataFrame to its feature ``views`` and collect it in a deterministic order."""
    joined = views.join(F.broadcast(small_df), "doc_id")
    rows = joined.select(
        *small_df.columns, F.struct(*VIEW_COLUMNS).alias("views")
    ).collect()
    return sorted(rows, key=lambda row: row[:-1])


def _fit_classifier_pairs(
    examples: list[Row], pseudo_labels: list[_PseudoLabel]
) -> dict[str, _ClassifierPair]:
    """Fit both classifiers for each target that has enough labels.

    Each classifier uses the labelled examples and only the other view's pseudo-labels.
    """
    pairs = {}
    for target in _TARGETS:
        labelled = [
            (row.views, row[target]) for row in examples if row[target] is not None
        ]
        true_labels = np.array([label for _, label in labelled], bool)
        if min(true_labels.sum(), (~true_labels).sum()) < 2:
            continue
        models = []
        for view_index in _SIDES:
            pseudo_labelled = [
                p
                for p in pseudo_labels
                if p.target == target and p.teacher != view_index
            ]
            features, train_labels = zip(
                *labelled, *((p.views, p.label) for p in pseudo_labelled)
            )
            is_ground_truth = np.arange(len(train_labels)) < len(labelled)
            models.append(
                fit_calibrated(
                    _build_view(features, view_index),
                    np.array(train_labels),
                    is_ground_truth,
                )
            )
        pairs[target] = _ClassifierPair(tuple(models), prior_log_odds(true_labels))
    return pairs


def _select_most_confident(
    views: DataFrame,
    labelled_ids: DataFrame,
    pairs: dict[str, _ClassifierPair],
    max_per_class: int,
    confidence: float,
    materialize: Materializer,
) -> DataFrame:
    """Select the top unlabelled documents by margin per ``target``, ``teacher`` and ``label``."""
    candidates = map_rows(
        views.select("doc_id", *VIEW_COLUMNS),
        partial(_propose_pseudo_labels, pairs, math.log(confidence / (1 - confidence))),
        "doc_id long, target string, teacher int, label boolean, margin double",
    )
    window = Window.partitionBy("target", "teacher", "label")
    # Spark applies the rank limit within each task first, so no partition receives all documents.
    rank = F.row_number().over(
        window.orderBy(F.desc("margin"), F.xxhash64("doc_id"), "doc_id")
    )
    ranked = candidates.join(labelled_ids, "doc_id", "left_anti").withColumn(
        "rank", rank
    )
    return materialize(
        ranked.where(F.col("rank") <= max_per_class).drop("rank", "margin")
    )


def _build_view(features: Sequence[Sequence], view_index: int) -> FeatureView:
    numeric_features, tokens = zip(
        *(columns[2 * view_index : 2 * view_index + 2] for columns in features)
    )
    return FeatureView.of(numeric_features, tokens)


def _propose_pseudo_labels(
    pairs: dict[str, _ClassifierPair], min_margin: float, rows: Rows
) -> Rows:
    for batch in batched(rows, 2000):
        views = [
            _build_view([row[1:] for row in batch], view_index) for view_index in _SIDES
        ]
        for target, pair in pairs.items():
            combined, *per_view = pair.log_odds(views)
            predictions = np.sign(combined) * (abs(combined.round(6)) >= min_margin)
            for view_index, log_odds in enumerate(per_view):
                # The margin is this view's shift from the prior towards the combined prediction.
                margins = (predictions * (log_odds - pair.base)).round(6)
                for row, prediction, margin in zip(
                    batch, predictions.tolist(), margins.tolist()
                ):
                    if margin > 0:
                        yield row[0], target, view_index, prediction > 0, margin


def _score_documents(pairs: dict[str, _ClassifierPair], rows: Rows) -> Rows:
    for batch in batched(rows, 2000):
        views = [
            _build_view([row[2:] for row in batch], view_index) for view_index in _SIDES
        ]
        quality_scores, text_scores, metadata_scores = _predict_probabilities(
            pairs.get(_QUALITY), views
        )
        toxic_scores, _, _ = _predict_probabilities(pairs.get(_TOXIC), views)
        for row, *scores in zip(
            batch, quality_scores, toxic_scores, text_scores, metadata_scores
        ):
            yield *row[:2], *scores


def _predict_probabilities(
    pair: _ClassifierPair | None, views: Sequence[FeatureView]
) -> list[list[float | None]]:
    if pair is None:
        return [[None] * len(views[_TEXT].numbers)] * 3
    return [sigmoid(log_odds).round(6).tolist() for log_odds in pair.log_odds(views)]
