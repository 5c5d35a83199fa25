"""Build trees for different feature subsets and orders from a single set of cells."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    get,
    lit,
    posexplode,
    when,
)

from coppice.functions.outcomes import THRESHOLDS_SCHEMA, OutcomeCounts
from coppice.functions.paths import values_at
from coppice.operators.frames import literal_rows
from coppice.operators.pruning import select_profiles
from coppice.operators.tree import roll_up
from coppice.settings import ProfileSettings

_VARIANT_SCHEMA = f"""variant bigint, order_number int,
    settings struct<{THRESHOLDS_SCHEMA}, min_depth int>"""


def reorder_paths(
    cells: DataFrame, features: Sequence[str], orders: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode each cell into one row per ``order_number``, with ``path`` in that feature order."""
    paths = array(
        *(values_at([features.index(name) for name in order]) for order in orders)
    )
    other_columns = (name for name in cells.columns if name != "path")
    return cells.select(*other_columns, posexplode(paths).alias("order_number", "path"))


def build_variant_profiles(
    cells: DataFrame, features: Sequence[str], variants: Mapping[int, ProfileSettings]
) -> DataFrame:
    """Build the profiles of each ``variant`` from outcome counts grouped by ``features``.

    Variants with the same feature order share one tree, and all are pruned together.
    """
    orders = list(dict.fromkeys(settings.features for settings in variants.values()))
    variant_groups = (
        [v for v in variants.values() if v.features == order] for order in orders
    )
    depths = get(
        array(*(_candidate_depths(group, len(features)) for group in variant_groups)),
        "order_number",
    )
    groups = roll_up(
        reorder_paths(cells, features, orders), depths, by=["order_number"]
    )
    rows = (
        {
            "variant": key,
            "order_number": orders.index(value.features),
            "settings": asdict(value),
        }
        for key, value in variants.items()
    )
    variant_table = literal_rows(cells.sparkSession, rows, _VARIANT_SCHEMA)
    # Safe to broadcast: one row per variant, which the caller already holds in memory.
    nodes = (
        groups.join(broadcast(variant_table), "order_number")
        .filter("size >= settings.min_group_size AND depth >= settings.min_depth")
        .withColumns(OutcomeCounts.named().summary(col("settings")))
        .withColumn("min_depth", col("settings.min_depth"))
        .drop("order_number", "settings")
    )
    return select_profiles(nodes, col("min_depth"), by=["variant"])


def _candidate_depths(variants: Sequence[ProfileSettings], cell_depth: int) -> Column:
    """Return the depths at which a cell can contribute to a profile of any of ``variants``."""
    profile_depths = sorted(
        {depth for settings in variants for depth in settings.profile_depths}
    )
    depths = lit(profile_depths).cast("array<int>")
    # At full depth each cell is a complete group, so drop the many small ones before the shuffle.
    too_small = col("size") < min(settings.min_group_size for settings in variants)
    return when(too_small, array_remove(depths, cell_depth)).otherwise(depths)
