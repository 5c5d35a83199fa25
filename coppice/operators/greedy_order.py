"""Greedy feature ordering that minimizes the entropy of hits one layer at a time.

Cases descend the tree while their group meets the minimum size. Cases that stop at the same node
form a cell, and an order is scored by the mean entropy of hits in its cells. Later features cannot
change the contribution of cases that have stopped, so each step only needs to score the newest
layer. All candidates for a layer are scored in a single job.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, get, lit, when

from coppice.functions.paths import values_at
from coppice.functions.statistics import total_entropy
from coppice.operators.frames import materialize

# Scores within this tolerance are tied. Ties go to the feature listed first.
_TIE_TOLERANCE = 1e-9


class FeatureChoice(NamedTuple):
    """A selected feature, with the mean ``entropy`` and number of ``cells`` after adding it."""

    feature: str
    entropy: float
    cells: int


class _LayerScore(NamedTuple):
    """Total entropy and count of a layer's retained groups and of cells stopping at its parents."""

    kept_bits: float = 0.0
    kept_cells: int = 0
    stopped_bits: float = 0.0
    stopped_cells: int = 0


def order_features_greedily(
    cells: DataFrame, features: Sequence[str], min_size: int
) -> Iterator[FeatureChoice]:
    """Yield all ``features`` in greedy order. ``cells`` needs ``path``, ``size`` and ``hits``."""
    checkpoint = materialize(cells.select("path", "size", "hits"), cases=F.sum("size"))
    if not checkpoint.rows:
        return
    selected: list[int] = []
    stopped_bits, stopped_cells = 0.0, 0
    while candidates := [
        index for index in range(len(features)) if index not in selected
    ]:
        layers = _score_layers(checkpoint.frame, selected, candidates, min_size)
        scores = {
            index: (stopped_bits + layer.stopped_bits + layer.kept_bits)
            / checkpoint.totals["cases"]
            for index, layer in layers.items()
        }
        best = next(
            index
            for index in candidates
            if scores[index] <= min(scores.values()) + _TIE_TOLERANCE
        )
        selected.append(best)
        stopped_bits += layers[best].stopped_bits
        stopped_cells += layers[best].stopped_cells
        yield FeatureChoice(
            features[best], scores[best], stopped_cells + layers[best].kept_cells
        )


def _score_layers(
    cells: DataFrame, selected: Sequence[int], candidates: Sequence[int], min_size: int
) -> dict[int, _LayerScore]:
    """Score the layer that each candidate would add after the ``selected`` feature indices."""
    size, hits = col("size"), col("hits")
    meets_min_size = size >= min_size
    groups = (
        cells.withColumn("parent", values_at(selected))
        .withColumn("candidate", explode(lit(list(candidates))))
        .groupBy("candidate", "parent", get("path", "candidate"))
        .agg(F.sum(size).alias("size"), F.sum(hits).alias("hits"))
    )
    parents = groups.groupBy("candidate", "parent").agg(
        F.sum(size).alias("size"),
        F.sum(when(meets_min_size, total_entropy(hits, size)).otherwise(0.0)).alias(
            "kept_bits"
        ),
        count_if(meets_min_size).alias("kept_cells"),
        F.sum(when(~meets_min_size, size)).alias("stopped"),
        F.sum(when(~meets_min_size, hits)).alias("stopped_hits"),
    )
    # The root is exempt from the minimum size.
    nodes = parents.filter(meets_min_size) if selected else parents
    totals = nodes.groupBy("candidate").agg(
        F.sum("kept_bits"),
        F.sum("kept_cells"),
        F.sum(total_entropy(col("stopped_hits"), col("stopped"))),
        count("stopped"),
    )
    layers = {
        candidate: _LayerScore(*metrics) for candidate, *metrics in totals.collect()
    }
    return {index: layers.get(index, _LayerScore()) for index in candidates}
