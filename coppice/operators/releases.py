"""Release history of published profile sets.

A set consists of the profiles that share a ``created_at``. It is in effect until the next set is
created, and the latest set is called *active*.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    lead,
    row_number,
    sort_array,
    struct,
    transform,
)

from coppice.functions.times import find_floor_timestamp, moment
from coppice.operators.frames import SizedFrame, materialize
from coppice.operators.joins import lookup_join
from coppice.operators.matching import RuleBook, assign_once


def get_latest_release_time(
    published: DataFrame, before: datetime | None = None
) -> datetime | None:
    """Return the latest ``created_at``, optionally ``before`` a time, or None if there is none."""
    release_times = published.select("created_at")
    if before is not None:
        release_times = release_times.filter(col("created_at") < moment(before))
    latest = release_times.orderBy(desc("created_at")).first()
    return latest.created_at if latest else None


def get_release_profiles(
    published: DataFrame, created_at: datetime | None
) -> DataFrame:
    """Return the profiles of one set. Predicate pushdown lets the scan skip other sets."""
    return published.filter(col("created_at") == moment(created_at))


def get_active_profiles(published: DataFrame) -> DataFrame:
    """Return the profiles of the latest set."""
    return get_release_profiles(published, get_latest_release_time(published))


def list_release_times(published: DataFrame) -> list[datetime]:
    """Return the creation time of each set, oldest first."""
    return sorted(
        row.created_at for row in published.select("created_at").distinct().collect()
    )


def release_time_as_of(published: DataFrame, time_column: str) -> Column:
    """Return the creation time of the set in effect at ``time_column``; null before the first set.

    Each row searches a literal of the release times, which avoids a range join.
    """
    return find_floor_timestamp(list_release_times(published), col(time_column))


def assign_as_of(
    cases: DataFrame,
    published: DataFrame,
    features: Sequence[str],
    time_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Run ``assign_once`` using the set in effect at each case's ``time_column``.

    Also adds ``set_created_at``, which is null before the first set.
    """
    profile_sets = published.withColumnRenamed("created_at", "set_created_at")
    rule_book = RuleBook.of_published(profile_sets, features, by=["set_created_at"])
    cases_with_release = cases.withColumn(
        "set_created_at", release_time_as_of(published, time_column)
    )
    return assign_once(
        cases_with_release, rule_book, features, [*columns, "set_created_at"]
    )


def build_release_calendar(published: DataFrame) -> SizedFrame:
    """Return each set's ``created_at``, 1-based ``release_number`` and ``next_created_at``."""
    # The unpartitioned window holds one row per release, regardless of the number of profiles.
    release_window = Window.orderBy("created_at")
    return materialize(
        published.select("created_at")
        .distinct()
        .withColumn("release_number", row_number().over(release_window))
        .withColumn("next_created_at", lead("created_at").over(release_window))
    )


def get_rules_per_release(published: DataFrame) -> DataFrame:
    """Return one row per set and distinct ``rule``, with the release calendar columns.

    Rules are compared ignoring entry order and duplicate entries. Duplicate rules within a set are
    deduplicated to the lowest ``profile_id``, along with its ``profile_type`` and ``size``.
    """
    entries = transform("features", lambda entry: struct(entry["name"], entry["value"]))
    rules = (
        published.groupBy(
            "created_at", sort_array(array_distinct(entries)).alias("rule")
        )
        .agg(F.min(struct("profile_id", "profile_type", "size")).alias("first"))
        .select("created_at", "rule", "first.*")
    )
    return lookup_join(
        rules, build_release_calendar(published), ["created_at"], "inner"
    )


def compare_consecutive_releases(
    states: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the minimum ``state`` per key for each release after the first and its predecessor.

    ``states`` must include the release calendar columns. Each row is emitted as the ``new`` side of
    its own release and the ``old`` side of the next, which avoids a full outer self-join.
    """
    new_side = "if(release_number > 1, created_at, NULL), NULL, state"
    old_side = "next_created_at, state, NULL"
    return (
        states.selectExpr(
            *key_columns, f"stack(2, {new_side}, {old_side}) AS (created_at, old, new)"
        )
        .filter("created_at IS NOT NULL")
        .groupBy("created_at", *key_columns)
        .agg(F.min("old").alias("old"), F.min("new").alias("new"))
    )
