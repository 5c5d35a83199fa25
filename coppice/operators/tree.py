"""Build the outcome tree.

Cases are scanned once and aggregated into *cells*, one per combination of all feature values. Every
level of the tree is then rolled up from the cells in one aggregation. Both steps use partial
aggregation before the shuffle, so skewed feature values add no cost.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when, zeroifnull

from coppice.functions.outcomes import OutcomeCounts, count_outcomes, indicator
from coppice.functions.paths import (
    ARRAY_ENCODING,
    TEXT_ENCODING,
    feature_path,
    path_from_text,
    path_to_text,
    quoted,
)
from coppice.operators.frames import materialize
from coppice.settings import INBETWEEN, ProfileSettings
from coppice.sources.schemas import check_cases, check_categorical


def aggregate_cells(
    cases: DataFrame,
    features: Sequence[str],
    measures: Sequence[Column] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` per ``by`` and full ``path``, defaulting to a row count, ``size``."""
    check_categorical(cases, features)
    # Alias features to avoid name collisions with measures. Cast to text only after aggregating.
    features_by_alias = {f"_feature_{i}": name for i, name in enumerate(features)}
    grouped = cases.groupBy(
        *by,
        *(col(quoted(name)).alias(alias) for alias, name in features_by_alias.items()),
    )
    cells = grouped.agg(*(measures or [count("*").alias("size")]))
    return cells.withColumn("path", feature_path(cells, list(features_by_alias))).drop(
        *features_by_alias
    )


def roll_up(
    cells: DataFrame,
    depths: Sequence[int] | Column,
    min_size: int | None = None,
    by: Sequence[str] = (),
    **agg_overrides: Callable[[str], Column],
) -> DataFrame:
    """Sum the measure columns of ``cells`` per ``by`` and ``path`` prefix, at each of ``depths``.

    ``depths`` may be an array column, to use different levels for each ``by``. With ``min_size``,
    cells must be distinct and groups with a smaller ``size`` are dropped, except for the root at
    depth 0. Without ``by``, the root is returned even for empty input. ``agg_overrides`` maps column
    names to aggregates to use instead of sum. Paths keep their encoding, either array or text.
    """
    encoding = (
        TEXT_ENCODING if dict(cells.dtypes)["path"] == "string" else ARRAY_ENCODING
    )
    measures = [name for name in cells.columns if name not in (*by, "path")]
    depth_array = (
        depths if isinstance(depths, Column) else lit(list(depths)).cast("array<int>")
    )
    predicate = "depth <= _length"
    if min_size is not None:
        # Each cell is a complete group at the deepest level, so the many small ones can be
        # filtered out before the shuffle.
        predicate = f"depth < _length OR (depth = _length AND size >= {min_size})"
    prefix_rows = (
        cells.withColumn("_length", expr(encoding.length))
        .withColumn("depth", explode(depth_array))
        .filter(predicate)
        .selectExpr(*by, f"{encoding.prefix} AS path", *measures)
    )
    if not by and 0 in depths:
        zeros = ", ".join(f"0 AS {name}" for name in measures)
        prefix_rows = prefix_rows.unionByName(
            cells.sparkSession.sql(f"SELECT {encoding.root} AS path, {zeros}")
        )
    groups = (
        prefix_rows.groupBy(*by, "path")
        .agg(*(agg_overrides.get(name, F.sum)(name).alias(name) for name in measures))
        .withColumn("depth", expr(encoding.length))
    )
    return (
        groups
        if min_size is None
        else groups.filter(f"size >= {min_size} OR depth = 0")
    )


def count_groups(
    cases: DataFrame,
    settings: ProfileSettings,
    depths: Sequence[int],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return outcome counts and ``extra_aggs`` sums for sufficiently large groups at ``depths``.

    Paths make up most of the shuffled data, so they are text-encoded until the groups below
    ``min_group_size`` have been filtered out.
    """
    num_features = len(settings.features)
    cells = aggregate_cells(
        cases, settings.features, [*count_outcomes(settings), *extra_aggs]
    )
    encoded_cells = cells.withColumn("path", path_to_text(num_features))
    groups = roll_up(encoded_cells, depths, settings.min_group_size)
    return groups.withColumn("path", path_from_text(num_features))


def count_groups_for_builds(
    cases: DataFrame, builds: Collection[ProfileSettings]
) -> dict[ProfileSettings, DataFrame]:
    """Precompute each build's group counts at its profile depths, for use in ``grow_tree``.

    Builds with the same features have the same groups, so they share one scan of the cases. A build
    whose features match no other build's would not benefit, and is omitted.
    """
    counts_by_build = {}
    for features in dict.fromkeys(build.features for build in builds):
        matching_builds = [
            build for build in dict.fromkeys(builds) if build.features == features
        ]
        if len(matching_builds) > 1:
            counts_by_build |= _count_in_one_pass(cases, matching_builds)
    return counts_by_build


def grow_tree(
    cases: DataFrame,
    settings: ProfileSettings,
    depths: Sequence[int] | None = None,
    extra_aggs: Sequence[Column] = (),
    group_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the unpruned tree, or only its levels at ``depths``, with one row per node.

    Each node has its ``path``, ``depth``, outcome counts, rates, ``source_counts``, ``profile_type``
    and the ``extra_aggs`` sums. The root represents all cases; it is inbetween and has null rates.

    Passing ``group_counts``, precomputed with the same depths and sums, avoids scanning the cases.
    """
    check_cases(cases, settings)
    sources = _source_columns_by_alias(settings)
    if group_counts is None:
        source_sums = [
            F.sum(indicator(name)).alias(alias) for alias, name in sources.items()
        ]
        depths = settings.all_depths if depths is None else depths
        group_counts = count_groups(
            cases, settings, depths, [*source_sums, *extra_aggs]
        )

    statistics = OutcomeCounts.named().summary(settings)
    statistics["source_counts"] = expr(
        f"CAST(array({', '.join(sources)}) AS array<bigint>)"
    )
    is_non_root = col("depth") > 0
    columns = {name: when(is_non_root, value) for name, value in statistics.items()}
    columns["profile_type"] = columns["profile_type"].otherwise(INBETWEEN)
    return group_counts.withColumns(columns).drop(*sources)


def _source_columns_by_alias(settings: ProfileSettings) -> dict[str, str]:
    """Return the source column names, keyed by the aliases of their per-group sums."""
    return {f"_source_{i}": name for i, name in enumerate(settings.source_columns)}


def _count_in_one_pass(
    cases: DataFrame, builds: Sequence[ProfileSettings]
) -> dict[ProfileSettings, DataFrame]:
    """Aggregate each outcome column once over all required groups, then select each build's counts."""
    rate_columns, source_columns = set(), set()
    for build in builds:
        check_cases(cases, build)
        rate_columns |= {build.hit_column, build.refusal_column}
        source_columns |= set(build.source_columns)
    count_aliases = {name: f"_known_{i}" for i, name in enumerate(sorted(rate_columns))}
    sum_aliases = {
        name: f"_total_{i}"
        for i, name in enumerate(sorted(rate_columns | source_columns))
    }
    aggs = [
        count(indicator(name)).alias(alias) for name, alias in count_aliases.items()
    ]
    aggs += [F.sum(indicator(name)).alias(alias) for name, alias in sum_aliases.items()]

    min_size_build = min(builds, key=lambda build: build.min_group_size)
    depths = sorted({depth for build in builds for depth in build.profile_depths})
    columns = ("path", "depth", "size", *count_aliases.values(), *sum_aliases.values())
    groups = materialize(
        count_groups(cases, min_size_build, depths, aggs).select(*columns)
    ).frame

    def select_build_groups(build: ProfileSettings) -> DataFrame:
        predicate = (col("size") >= build.min_group_size) & (
            col("depth") >= build.min_depth
        )
        return groups.filter(predicate).select(
            "path",
            "size",
            col(count_aliases[build.hit_column]).alias("hit_known"),
            zeroifnull(sum_aliases[build.hit_column]).alias("hits"),
            col(count_aliases[build.refusal_column]).alias("refusal_known"),
            zeroifnull(sum_aliases[build.refusal_column]).alias("refusals"),
            *(
                col(sum_aliases[name]).alias(alias)
                for alias, name in _source_columns_by_alias(build).items()
            ),
            "depth",
        )

    return {build: select_build_groups(build) for build in builds}
