"""A salted stream-stream join that distributes the state of hot keys across tasks.

Each join key has a grid of salt buckets (*lanes*). A left record is replicated across one grid row
and a right record across one grid column, so each pair matches in exactly one bucket. Existing
state cannot be repartitioned, so salt counts are fixed on the first run: hot keys in the backlog
get as many salts as they need, and all other keys get a minimum count in case they become hot later.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, pmod, sequence, xxhash64

from coppice.operators.joins import find_hot_keys, with_salt_count
from coppice.settings import SettingsError
from coppice.sources.folders import Folder


class Side(NamedTuple):
    """One join input: a ``stream``, its row ID column, and its backlog as a static DataFrame."""

    stream: DataFrame
    row_id: str
    backlog: DataFrame

    @property
    def lane(self) -> str:
        return f"{self.row_id}_lane"


def salted_stream_join(
    left: Side, right: Side, join_key: str, salt_folder: Folder, min_salts: int
) -> DataFrame:
    """Inner-join two streams on ``join_key``. ``salt_folder`` must be kept with the checkpoint.

    Each side uses at least ``min_salts`` salts per key, at the cost of replicating each row that
    many times.
    """
    if min_salts < 1 or salt_folder.tag("base") not in (None, str(min_salts)):
        raise SettingsError(
            f"{salt_folder.location} cannot be given a base grid of {min_salts}"
        )
    salt_folder.set_tag("base", str(min_salts))
    for side in (left, right):
        if not (salt_folder / side.row_id).exists():
            salt_folder.publish(
                side.row_id, find_hot_keys(side.backlog, [join_key]).frame
            )

    def add_salt_columns(this_side: Side, other_side: Side) -> DataFrame:
        df = this_side.stream
        for side in (this_side, other_side):
            salt_counts = (salt_folder / side.row_id).read(
                "key_hash bigint, salts bigint"
            )
            df = with_salt_count(df, salt_counts, [join_key], side.lane)
            df = df.withColumn(side.lane, greatest(side.lane, lit(min_salts)))
        hashed_salt = pmod(xxhash64(this_side.row_id), col(this_side.lane))
        exploded_salts = explode(sequence(lit(0), col(other_side.lane) - 1))
        return df.withColumn(this_side.lane, hashed_salt).withColumn(
            other_side.lane, exploded_salts
        )

    salt_columns = [left.lane, right.lane]
    return (
        add_salt_columns(left, right)
        .join(add_salt_columns(right, left), [join_key, *salt_columns])
        .drop(*salt_columns)
    )
