"""Profile assignment for micro-batches using the currently active profile set."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from coppice.defaults import FEATURES
from coppice.functions.times import moment
from coppice.operators.matching import RuleBook, assign_once
from coppice.operators.releases import get_latest_release_time, get_release_profiles


class ActiveRuleCache:
    """Caches the latest set's rules, checking ``read_sets`` for a new release before each batch."""

    def __init__(self, read_sets: Callable[[], DataFrame]) -> None:
        self._read_sets = read_sets
        self._created_at: datetime | None = None
        self._book: RuleBook | None = None

    def assign(self, batch_df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``profile_id``, ``profile_type`` and ``set_created_at``.

        A micro-batch is a static DataFrame, so a set too large to broadcast uses a salted join.
        """
        published = self._read_sets()
        latest_release_time = get_latest_release_time(published)
        if self._book is None or latest_release_time != self._created_at:
            self._book = RuleBook.of_published(
                get_release_profiles(published, latest_release_time), FEATURES
            )
            self._created_at = latest_release_time
        assigned = assign_once(
            batch_df, self._book, FEATURES, batch_df.drop(*FEATURES).columns
        )
        return assigned.drop("depth").withColumn(
            "set_created_at", moment(latest_release_time)
        )
