"""Target-encode feature values as hit rates, so that a model has one input per feature.

The rates are held in a lookup table joined to the cases, so features can have any cardinality.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct, zeroifnull

from coppice.operators.frames import SizedFrame, materialize
from coppice.operators.joins import lookup_join
from coppice.operators.marginals import sum_per_value


@dataclass(frozen=True)
class ValueRates:
    """A target encoder based on the smoothed hit rate of each feature value.

    Attributes:
        counts: The ``size`` and ``hits`` of each ``value`` at each path position (``place``).
        width: The number of features in a path.
        overall: The global hit rate, used as the fallback for values missing from ``counts``.
        prior_cases: The smoothing weight, as a number of pseudo-cases with the ``overall`` rate.
    """

    counts: SizedFrame
    width: int
    overall: float
    prior_cases: int

    @classmethod
    def of(cls, cells: SizedFrame, width: int, min_size: int, prior_cases: int) -> Self:
        """Fit rates for values with at least ``min_size`` cases, from ``checkpoint_cells`` output."""
        global_rate = (cells.totals["hits"] + 0.5) / (cells.totals["size"] + 1)
        counts = sum_per_value(cells.frame).filter(col("size") >= min_size)
        return cls(materialize(counts), width, global_rate, prior_cases)

    def rate(self, size: Column, hits: Column) -> Column:
        smoothed = (hits + self.prior_cases * self.overall) / (size + self.prior_cases)
        return coalesce(smoothed, lit(self.overall))

    def encode(
        self, df: DataFrame, encode_fn: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Add an ``inputs`` array holding ``encode_fn(size, hits)`` for each value in ``path``."""
        input_columns = [f"_input_{i}" for i in range(self.width)]
        keyed_counts = self.counts.frame.select(
            struct("place", "value"), "size", "hits"
        )
        lookup = self.counts.derive(keyed_counts).renamed("_term", "_size", "_hits")
        encoded_value = encode_fn(col("_size"), col("_hits"))
        encoded = df
        for i, name in enumerate(input_columns):
            join_key = expr(f"struct({i} AS place, get(path, {i}) AS value) AS _term")
            joined = lookup_join(
                encoded.select("*", join_key),
                lookup,
                ["_term"],
                keys_like=df.select(join_key),
            )
            encoded = joined.select(*encoded.columns, encoded_value.alias(name))
        return encoded.select(*df.columns, array(*input_columns).alias("inputs"))


def checkpoint_cells(cells: DataFrame) -> SizedFrame:
    """Checkpoint ``path``, ``size`` and ``hits``, and compute the ``size`` and ``hits`` totals."""
    totals = {name: zeroifnull(F.sum(name)) for name in ("size", "hits")}
    return materialize(cells.select("path", *totals), **totals)
