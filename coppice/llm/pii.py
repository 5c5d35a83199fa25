"""Detection and redaction of personally identifiable information (PII).

High-recall generators produce overlapping candidate spans (``pii_candidates``). Candidates that
pass a format validation rule are always kept. Those without a rule are scored by boosted trees on
format and context, then filtered by a per-type threshold on the calibrated probability. Inference
is a single SQL expression per row, so it needs no shuffle and no Python on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coppice.llm import documents
from coppice.llm.array_sql import let, prefix_scan
from coppice.llm.boosting import BoostedTrees, fit_platt_scaling, fit_trees, sigmoid
from coppice.llm.pii_candidates import (
    FEATURES_SQL,
    PII_TYPES,
    VALIDATION_SQL,
    candidate_spans_sql,
)

_HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII type."""

    trees: BoostedTrees
    scale: float
    shift: float
    thresholds: Mapping[str, float]


def fit_pii_model(
    labelled_df: DataFrame, miss_cost: float = 2.0, max_candidates: int = 20_000
) -> PiiModel:
    """Fit a model on texts with PII annotated in ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_candidates`` candidate spans are sampled by hash. The trees are trained on two
    thirds of the texts. The holdout set is used to calibrate them and to select the minimum-cost
    threshold for each PII type, where a false negative costs ``miss_cost`` false positives.
    """
    matches_label = (
        "mark.kind = span.kind AND mark.start = span.start AND mark.end = span.end"
    )
    rows = (
        labelled_df.select(documents.text(), "spans")
        .selectExpr(
            "xxhash64(text) AS source",
            "spans",
            f"explode({candidate_spans_sql('text')}) AS span",
        )
        .filter(f"({VALIDATION_SQL}) IS NULL")
        .selectExpr(
            "xxhash64(source, span) AS draw",
            f"pmod(source, {_HOLDOUT_MODULUS}) = 0 AS held_out",
            "span.kind",
            f"{FEATURES_SQL} AS features",
            f"ifnull(exists(spans, mark -> {matches_label}), false) AS label",
        )
        .orderBy("draw")
        .limit(max_candidates)
        .collect()
    )
    if len({row.held_out for row in rows}) < 2:
        raise ValueError(
            "the labelled texts have too few candidate spans to learn from"
        )
    _, held_out, pii_types, features, labels = map(np.array, zip(*rows))
    trees = fit_trees(features[~held_out], labels[~held_out])

    margins, pii_types, labels = (
        trees.margins(features[held_out]),
        pii_types[held_out],
        labels[held_out],
    )
    scale, shift = fit_platt_scaling(margins, labels)
    probs = sigmoid(scale * margins + shift)
    thresholds = {
        pii_type: _select_min_cost_threshold(
            probs[pii_types == pii_type], labels[pii_types == pii_type], miss_cost
        )
        for pii_type in PII_TYPES
    }
    return PiiModel(trees, scale, shift, thresholds)


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id``, the detected PII ``spans`` and the ``redacted`` text for every row.

    A span has ``start`` and ``end`` (exclusive) in code points, ``kind``, a probability ``chance``,
    and ``proven``, which is true if it passed a validation rule. Spans are sorted by start, then in
    ``PII_TYPES`` order. They can overlap, but an unvalidated span nested in another is dropped; for
    identical ranges, the more probable span is kept. ``redacted`` replaces each group of
    overlapping spans with a tag such as ``<EMAIL>``.

    Texts are scanned in full regardless of length. A null text is treated as empty and has no
    spans. Rows are processed independently, so null and duplicate ids pass through.
    """
    spans = _sort_spans_by_position(
        _drop_nested_spans(
            _filter_spans_by_threshold(candidate_spans_sql("text"), model)
        )
    )
    return (
        docs.select(documents.doc_id(), documents.text())
        .withColumn("spans", expr(spans))
        .selectExpr(
            "doc_id",
            "spans",
            f"if(size(spans) = 0, text, {_redaction_sql()}) AS redacted",
        )
    )


def _select_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the Bayes-optimal one."""
    bayes_threshold = 1 / (1 + miss_cost)

    def compute_cost(threshold: float) -> tuple[float, float]:
        predicted = probs >= threshold
        return miss_cost * (labels & ~predicted).sum() + (
            predicted & ~labels
        ).sum(), abs(threshold - bayes_threshold)

    return min((step / 20 for step in range(2, 19)), key=compute_cost)


def _filter_spans_by_threshold(candidates: str, model: PiiModel) -> str:
    margin = let("features", FEATURES_SQL, model.trees.as_sql("features"))
    probability = f"1 / (1 + exp(-({model.scale!r}D * {margin} + {model.shift!r}D)))"
    scored_span = (
        "named_struct('start', span.start, 'end', span.end, 'kind', span.kind,"
        f" 'chance', coalesce(double(proven), {probability}), 'proven', proven IS TRUE)"
    )
    threshold_cases = " ".join(
        f"WHEN '{pii_type}' THEN {value!r}D"
        for pii_type, value in model.thresholds.items()
    )
    return (
        f"filter(transform({candidates}, span -> {let('proven', VALIDATION_SQL, scored_span)}),"
        f" span -> span.chance >= CASE span.kind {threshold_cases} END)"
    )


def _drop_nested_spans(spans: str) -> str:
    sorted_spans = _sort_spans(
        spans, "span.start, -span.end, NOT span.proven, -span.chance"
    )
    filtered_spans = "filter(ranked, (span, i) -> span.proven OR span.end > covered[i])"
    return let(
        "ranked",
        sorted_spans,
        let("covered", _running_max_end("ranked"), filtered_spans),
    )


def _sort_spans_by_position(spans: str) -> str:
    return _sort_spans(
        spans, f"span.start, find_in_set(span.kind, '{','.join(PII_TYPES)}')"
    )


def _redaction_sql() -> str:
    """Build SQL that redacts ``spans`` in ``text``, using a character array for fast slicing."""
    gap = "array_join(slice(signs, covered[i] + 1, span.start - covered[i]), '')"
    gap_and_tag = (
        f"if(span.start < covered[i], '', {gap} || '<' || upper(span.kind) || '>')"
    )
    redacted = (
        f"array_join(transform(spans, (span, i) -> {gap_and_tag}), '')"
        " || substr(text, element_at(covered, -1) + 1)"
    )
    return let(
        "signs", "split(text, '')", let("covered", _running_max_end("spans"), redacted)
    )


def _running_max_end(spans: str) -> str:
    """Build SQL for the maximum ``end`` before each span, followed by the overall maximum."""
    return prefix_scan(f"{spans}.end", "greatest(so_far, value)")


def _sort_spans(spans: str, sort_keys: str) -> str:
    keyed_spans = f"transform({spans}, span -> named_struct('key', struct({sort_keys}), 'span', span))"
    return f"transform(sort_array({keyed_spans}), keyed -> keyed.span)"
