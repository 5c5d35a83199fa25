"""The directory of an extendible hash table (Fagin et al., 1979), stored as a Spark DataFrame."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftleft, shiftright

from coppice.operators.frames import SizedFrame, materialize
from coppice.operators.joins import lookup_join


@dataclass(frozen=True)
class HashDirectory:
    """Maps keys to buckets by their leading bits.

    Attributes:
        key_bits: The key width in bits. Keys must be non-negative.
        global_depth: The number of leading bits used to select a slot.
        slots: One row per ``slot`` with its local ``depth``, the length of the bit prefix shared
            by all keys in its bucket. Slots with that same prefix point to the same bucket.
    """

    key_bits: int
    global_depth: int
    slots: SizedFrame

    @classmethod
    def grow(cls, keys: SizedFrame, key_bits: int, capacity: int) -> Self:
        """Build a directory for distinct ``keys``, splitting buckets that exceed ``capacity``.

        Skips depths at which even the average bucket would overflow, so hashed keys need only two
        or three passes regardless of their count.
        """
        depth = max((keys.rows // capacity).bit_length() - 1, 0)
        slots = keys.frame.sparkSession.range(2**depth).toDF("slot")
        directory = cls(
            key_bits, depth, materialize(slots.withColumn("depth", lit(depth)))
        )
        while True:
            counts = directory.locate(keys.frame).groupBy("bucket", "depth").count()
            oversized = materialize(
                counts.filter(col("count") > capacity), deepest=F.max("depth")
            )
            if not oversized.rows:
                return directory
            directory = directory._split(oversized)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` (identified by its lowest key) and local ``depth`` of each ``key``."""
        with_slot = df.withColumn(
            "slot", shiftright("key", self.key_bits - self.global_depth)
        )
        low_bits = f"{self.key_bits} - depth"
        return (
            lookup_join(with_slot, self.slots, ["slot"], "inner")
            .withColumn(
                "bucket", expr(f"shiftleft(shiftright(key, {low_bits}), {low_bits})")
            )
            .drop("slot")
        )

    def _split(self, oversized: SizedFrame) -> Self:
        """Increment the local depth of ``oversized`` buckets, doubling the directory if needed."""
        depth = max(self.global_depth, oversized.totals["deepest"] + 1)
        slots = self.slots.frame.sparkSession.range(2**depth).select(
            col("id").alias("new_slot"),
            shiftleft("id", self.key_bits - depth).alias("key"),
        )
        updated_slots = (
            self.locate(slots)
            .join(oversized.select("bucket", "count").join_side, "bucket", "left")
            .selectExpr("new_slot AS slot", "depth + int(count IS NOT NULL) AS depth")
        )
        return type(self)(self.key_bits, depth, materialize(updated_slots))
