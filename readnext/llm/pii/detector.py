"""PII detection: generate candidate spans, score them with boosted trees and filter them by calibrated thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    format_string,
    inline_outer,
    lit,
    sort_array,
    transform,
    upper,
    xxhash64,
)

from readnext.llm.pii.boosting import BoostedTrees, fit_trees
from readnext.llm.pii.candidates import (
    KINDS,
    features,
    kind_index,
    find_candidate_spans,
)
from readnext.llm.pii.spans import replace_spans, with_running_max_end
from readnext.numeric.arrow import vectors_to_matrix


@dataclass(frozen=True)
class PersonalDataDetector:
    """A PII detector consisting of boosted trees and a log-odds decision threshold for each of ``KINDS``.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are ``certain`` and are
    always selected. Each row is processed independently, in full and without a shuffle, so duplicate rows get the same
    result.
    """

    trees: BoostedTrees
    thresholds: list[float]

    def find(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add a ``spans`` column: structs of ``kind``, ``start``, ``end`` (code points, exclusive) and ``certain``.

        Spans are sorted by start, then by kind in ``KINDS`` order. They may overlap, but a span that is not certain is
        dropped if another span contains it. Null and empty texts have no spans. An existing ``spans`` column is
        overwritten, and an empty input returns no rows.
        """
        return docs.withColumn("spans", self.spans(col(text_column)))

    def redact(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Replace each span with a placeholder such as ``[EMAIL]``. Nulls and texts without spans are unchanged."""
        text = col(text_column)
        redacted = replace_spans(
            text,
            self.spans(text),
            lambda span: format_string("[%s]", upper(span["kind"])),
        )
        return docs.withColumn(text_column, redacted)

    def spans(self, text: Column) -> Column:
        """Build the column expression for the detected spans, as used by ``find``."""

        def is_selected(span: Column) -> Column:
            threshold = lit(self.thresholds)[kind_index(span["kind"])]
            return span["certain"] | (
                self.trees.log_odds_column(features(span)) > threshold
            )

        def to_sort_key(span: Column) -> Column:
            start = span["match"]["start"]
            end = span["match"]["end"]
            sort_fields = (
                start.alias("start"),
                (-end).alias("order"),
                (~span["certain"]).alias("proposed"),
            )
            return F.struct(
                *sort_fields, kind_index(span["kind"]).alias("kind"), end.alias("end")
            )

        def drop_nested_candidates(spans: Column, max_ends: Column) -> Column:
            filtered = F.filter(
                spans, lambda span, i: ~span["proposed"] | (span["end"] > max_ends[i])
            )
            return transform(
                filtered,
                lambda span: F.struct(
                    *_select_fields(span, "start", "kind", "end", "proposed")
                ),
            )

        def to_output_span(span: Column) -> Column:
            kind = lit(KINDS)[span["kind"]]
            is_certain = ~span["proposed"]
            return F.struct(
                kind.alias("kind"),
                *_select_fields(span, "start", "end"),
                is_certain.alias("certain"),
            )

        selected = sort_array(
            transform(F.filter(find_candidate_spans(text), is_selected), to_sort_key)
        )
        return transform(
            sort_array(with_running_max_end(selected, drop_nested_candidates)),
            to_output_span,
        )


def fit_detector(
    examples: DataFrame,
    max_candidates: int = 50_000,
    *,
    trees: int = 40,
    depth: int = 5,
    miss_cost: float = 3.0,
) -> PersonalDataDetector:
    """Train a detector on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    ``generate_synthetic_examples`` produces suitable input. A candidate is labelled positive if it covers a
    ground-truth span of the same kind. At most ``max_candidates`` candidates, sampled by hash, are collected to the
    driver. Candidates from two thirds of the texts train the trees. The rest calibrate each kind's threshold to
    minimize cost, where a false negative costs ``miss_cost`` times as much as a false positive. With no examples, only
    certain spans are selected.
    """

    def label_candidate(span: Column) -> Column:
        def is_covered(true_span: Column) -> Column:
            is_contained = (true_span["start"] >= span["match"]["start"]) & (
                true_span["end"] <= span["match"]["end"]
            )
            return is_contained & (true_span["kind"] == span["kind"])

        return F.struct(
            features(span).alias("features"),
            exists("spans", is_covered).eqNullSafe(True).alias("label"),
        )

    uncertain_spans = F.filter(
        find_candidate_spans(col("text")), lambda span: ~span["certain"]
    )
    candidates = examples.select(
        xxhash64("text").alias("draw"),
        inline_outer(transform(uncertain_spans, label_candidate)),
    )
    sample = (
        candidates.dropna()
        .orderBy("draw", "features", "label")
        .limit(max_candidates)
        .toArrow()
    )

    rows = vectors_to_matrix(sample["features"]).astype(int)
    labels = sample["label"].to_numpy()
    is_calibration = sample["draw"].to_numpy() % 3 == 0
    model = fit_trees(rows[~is_calibration], labels[~is_calibration], trees, depth)
    if not sample:
        return PersonalDataDetector(model, [0.0] * len(KINDS))
    log_odds = model.log_odds(rows)
    kind_masks = (is_calibration & (rows[:, i] == 1) for i in range(len(KINDS)))
    return PersonalDataDetector(
        model,
        [
            find_min_cost_threshold(log_odds[mask], labels[mask], miss_cost)
            for mask in kind_masks
        ],
    )


def find_min_cost_threshold(
    log_odds: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the optimum for perfectly calibrated log-odds."""
    bayes_threshold = -np.log(miss_cost)
    scores = np.unique(log_odds)
    thresholds = np.concatenate(
        [
            [bayes_threshold],
            scores[:1] - 1,
            (scores[:-1] + scores[1:]) / 2,
            scores[-1:] + 1,
        ]
    )
    false_negatives = np.searchsorted(np.sort(log_odds[labels]), thresholds, "right")
    false_positives = np.count_nonzero(~labels) - np.searchsorted(
        np.sort(log_odds[~labels]), thresholds, "right"
    )
    return float(
        thresholds[
            np.lexsort(
                [
                    np.abs(thresholds - bayes_threshold),
                    miss_cost * false_negatives + false_positives,
                ]
            )[0]
        ]
    )


def _select_fields(struct: Column, *names: str) -> list[Column]:
    return [struct[name].alias(name) for name in names]
