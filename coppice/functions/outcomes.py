"""Per-group outcome counts, and the rates and profile type derived from them.

Groups store counts rather than rates because counts are additive: a parent is the sum of its
children, a training fold is the total minus the holdout, and a correction is a signed delta.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from coppice.functions.paths import quoted
from coppice.settings import CHANCE, INBETWEEN, RISK, ProfileSettings

COUNT_COLUMNS = ("size", "hit_known", "hits", "refusal_known", "refusals")

# Struct schema for the thresholds that determine a group's profile type.
THRESHOLDS_SCHEMA = """chance_max_hit double, chance_max_refusal double, risk_min_hit double,
    min_group_size bigint"""


def indicator(col_name: str) -> Column:
    """Cast a boolean or 0/1 column to an integer."""
    return expr(f"CAST({quoted(col_name)} AS int)")


def count_outcomes(
    settings: ProfileSettings, prefix: str = "", condition: Column | None = None
) -> list[Column]:
    """Return the ``COUNT_COLUMNS`` aggregates, optionally filtered by ``condition``."""
    case, hit, refusal = (
        value if condition is None else when(condition, value)
        for value in (
            lit(1),
            indicator(settings.hit_column),
            indicator(settings.refusal_column),
        )
    )
    counts = (
        F.count(case),
        F.count(hit),
        zeroifnull(F.sum(hit)),
        F.count(refusal),
        zeroifnull(F.sum(refusal)),
    )
    return [count.alias(prefix + name) for name, count in zip(COUNT_COLUMNS, counts)]


def single_case_counts(settings: ProfileSettings) -> dict[str, Column]:
    """Return the ``COUNT_COLUMNS`` expressions for a single case, for use with ``withColumns``."""
    hit = indicator(settings.hit_column)
    refusal = indicator(settings.refusal_column)
    counts = (
        lit(1),
        hit.isNotNull().cast("int"),
        zeroifnull(hit),
        refusal.isNotNull().cast("int"),
        zeroifnull(refusal),
    )
    return dict(zip(COUNT_COLUMNS, counts))


@dataclass(frozen=True)
class OutcomeCounts:
    """Outcome counts for a group. Null outcomes count towards its size but not its rates."""

    size: Column
    hit_known: Column
    hits: Column
    refusal_known: Column
    refusals: Column

    @classmethod
    def named(cls, prefix: str = "") -> Self:
        """Reference the columns produced by ``count_outcomes`` with the same prefix."""
        return cls(*(col(prefix + name) for name in COUNT_COLUMNS))

    @classmethod
    def picked(cls, prefixes: Sequence[str], index_col: str) -> Self:
        """Select each row's counts using ``index_col``, a zero-based index into ``prefixes``."""
        count_arrays = (
            array(*(prefix + name for prefix in prefixes)) for name in COUNT_COLUMNS
        )
        return cls(*(get(counts, index_col) for counts in count_arrays))

    def counts(self) -> dict[str, Column]:
        """Return the count columns keyed by name."""
        return {name: getattr(self, name) for name in COUNT_COLUMNS}

    def __sub__(self, other: Self) -> Self:
        return type(self)(
            *(getattr(self, name) - getattr(other, name) for name in COUNT_COLUMNS)
        )

    @cached_property
    def hit_rate(self) -> Column:
        return try_divide(self.hits, self.hit_known)

    @cached_property
    def refusal_rate(self) -> Column:
        return try_divide(self.refusals, self.refusal_known)

    def profile_type(self, settings: ProfileSettings | Column) -> Column:
        """Return the group's profile type, or null if it is below the minimum group size.

        ``settings`` may be a struct column with ``THRESHOLDS_SCHEMA`` for per-row thresholds.
        Bounds are inclusive, chance is evaluated first, and a null rate never meets a threshold.
        """
        has_low_hit_rate = self.hit_rate <= settings.chance_max_hit / 100
        has_low_refusal_rate = self.refusal_rate <= settings.chance_max_refusal / 100
        return (
            when(self.size < settings.min_group_size, None)
            .when(has_low_hit_rate & has_low_refusal_rate, CHANCE)
            .when(self.hit_rate >= settings.risk_min_hit / 100, RISK)
            .otherwise(INBETWEEN)
        )

    def summary(self, settings: ProfileSettings | Column) -> dict[str, Column]:
        """Return the hit rate, refusal rate and profile type, for use with ``withColumns``."""
        return {
            "hit_rate": self.hit_rate,
            "refusal_rate": self.refusal_rate,
            "profile_type": self.profile_type(settings),
        }
