"""Jobs that build and inspect the outcome tree of the case table.

A node is a group of cases that share a prefix of feature values and meet the minimum group size.
Its ``path`` lists those values as strings. The root represents all cases and has an empty path.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from coppice.defaults import DEFAULT_PROFILE_SETTINGS
from coppice.functions.outcomes import OutcomeCounts, count_outcomes
from coppice.functions.paths import (
    feature_types,
    name_at,
    own_and_ancestor_paths,
    parent_path,
)
from coppice.operators.banding import assign_band, quantile_cuts
from coppice.operators.export import style_nodes, hash_nodes, number_nodes
from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join
from coppice.operators.pruning import with_fates
from coppice.operators.tree import aggregate_cells, count_groups, grow_tree, roll_up
from coppice.settings import ProfileSettings
from coppice.sources.outputs import resolve_output_folder, save
from coppice.sources.tables import read_table, row_position_hash

_BANDED_SETTINGS = replace(
    DEFAULT_PROFILE_SETTINGS, features=("purpose", "band", "office", "sponsored")
)
_ROOT_CAPTION = "All applications"
# 2^13 registers give a standard error near 1%, and small groups are counted almost exactly.
_SKETCH_BITS = 13


def tree_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Build the unpruned tree, with the size, rates, source counts and type of each node.

    A case with an unknown outcome counts towards the size but not towards that rate. The root has
    only a size. The nodes are written to ``tree_nodes`` with the ``parameter_set`` that was used.
    """
    nodes = grow_tree(read_table(spark, data_dir, "applications"), settings).selectExpr(
        "path",
        "depth",
        "size",
        "hit_rate",
        "refusal_rate",
        "if(hit_rate IS NULL, NULL, hits) AS hit_count",
        "source_counts",
        "profile_type",
    )
    output = nodes.withColumn("parameter_set", lit(settings.parameter_set))
    return save(resolve_output_folder(spark, output_dir) / "tree_nodes", output).drop(
        "parameter_set"
    )


def tree_node_numbers(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Number the nodes breadth-first and link each to its parent to form an edge list.

    The root is number 0. Within a layer, nodes are ordered by their feature values, nulls first.
    """
    cases = read_table(spark, data_dir, "applications")
    numbered = number_nodes(
        _count_node_sizes(cases, settings), feature_types(cases, settings.features)
    )
    return numbered.select(
        "path", "depth", "node_number", "layer_position", "parent_number"
    )


def tree_node_hashes(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Compute hash identifiers for each node and its parent that are stable across runs.

    Unlike a node's number, its hash depends only on its own feature names and values.
    """
    cases = read_table(spark, data_dir, "applications")
    hashed = hash_nodes(
        _count_node_sizes(cases, settings), feature_types(cases, settings.features)
    )
    return hashed.select("path", "node_hash", "parent_hash")


def tree_drawing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Write styled ``drawing_nodes`` and ``drawing_edges`` for any graph visualisation tool.

    Each node and its incoming edge are coloured by profile type. The label shows the node's number,
    value, rates and size. Returns the nodes.
    """
    styled_nodes = style_nodes(
        _build_numbered_tree(spark, data_dir, settings), _ROOT_CAPTION
    )
    folder = resolve_output_folder(spark, output_dir)
    saved_nodes = save(folder / "drawing_nodes", styled_nodes)
    edges = saved_nodes.filter("parent_number IS NOT NULL")
    save(
        folder / "drawing_edges",
        edges.select("parent_number", "node_number", "edge_color"),
    )
    return saved_nodes


def pruned_tree_drawing(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Return styled nodes for the final tree only: the profiles and their ancestors.

    Nodes keep the numbers and labels of ``tree_drawing``, so the two diagrams can be compared.
    """
    nodes = with_fates(
        _build_numbered_tree(spark, data_dir, settings), settings.min_depth
    )
    return style_nodes(nodes.filter("fate IN ('branch', 'profile')"), _ROOT_CAPTION)


def undersized_groups(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Report the child groups that each node drops for being below the minimum group size.

    A node's cases are grouped by ``next_feature``. Returns the nodes with at least one undersized
    child group, with the number of groups, cases and hits dropped.
    """
    cases = read_table(spark, data_dir, "applications")
    cells = aggregate_cells(cases, settings.features, count_outcomes(settings))
    is_undersized = col("size") < settings.min_group_size
    # Child sizes sum to the parent's size, so they also determine whether the parent is a node.
    is_node = (col("all_rows") >= settings.min_group_size) | (size("path") == 0)
    return (
        roll_up(cells, settings.all_depths[1:])
        .groupBy(parent_path().alias("path"))
        .agg(
            F.sum("size").alias("all_rows"),
            count_if(~is_undersized).alias("kept_groups"),
            count_if(is_undersized).alias("cut_groups"),
            F.sum(when(is_undersized, col("size"))).alias("cut_rows"),
            F.sum(when(is_undersized, col("hits"))).alias("cut_hits"),
        )
        .filter(is_node & (col("cut_groups") > 0))
        .withColumn("next_feature", name_at(settings.features, size("path")))
        .select(
            "path", "next_feature", "kept_groups", "cut_groups", "cut_rows", "cut_hits"
        )
    )


def tree_node_fates(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Return the status of each non-root node after pruning and depth filtering.

    ``fate`` is ``profile``, ``branch`` (ancestor of a profile), ``neutral`` (pruned, inbetween),
    ``merged`` (pruned, any other type) or ``shallow`` (removed only by the depth filter).
    """
    cases = read_table(spark, data_dir, "applications")
    columns = ("path", "depth", "size", "hit_rate", "refusal_rate", "profile_type")
    nodes = grow_tree(cases, settings, settings.all_depths[1:]).select(*columns)
    return with_fates(nodes, settings.min_depth).select(*columns, "fate")


def pruning_summary(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Summarise the pruning results for each layer of the tree.

    Counts the nodes of ``tree_node_fates``, and their cases, by depth, type and pruning status.
    """
    return (
        tree_node_fates(spark, data_dir, settings)
        .groupBy("depth", "profile_type", "fate")
        .agg(count("*").alias("nodes"), F.sum("size").alias("row_count"))
    )


def banded_feature_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "declared_funds",
    bands: int = 4,
    settings: ProfileSettings = _BANDED_SETTINGS,
) -> DataFrame:
    """Bin a numeric column into equal-frequency bands and build a tree with the ``band`` feature.

    Binning is needed because the tree only supports categorical features. ``banded_tree`` stores the
    exact quantiles as ``cut_points`` with the nodes, so that later cases get the same bands.
    """
    cases = read_table(spark, data_dir, "applications")
    cut_points = quantile_cuts(cases, column, bands)
    columns = ("path", "size", "hit_rate", "refusal_rate", "profile_type")
    banded = cases.withColumn("band", assign_band(col(column), cut_points))
    nodes = grow_tree(banded, settings, settings.all_depths[1:]).select(
        *columns,
        lit(column).alias("banded_column"),
        lit(cut_points)
        .cast(f"array<{dict(cases.dtypes)[column]}>")
        .alias("cut_points"),
        lit(settings.parameter_set).alias("parameter_set"),
    )
    return save(resolve_output_folder(spark, output_dir) / "banded_tree", nodes).select(
        *columns
    )


def shrunk_node_rates(
    spark: SparkSession,
    data_dir: str,
    prior_rows: int = 50,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Smooth the hit rates of small groups by shrinking each node's rate towards its parent's.

    The prior adds ``prior_rows`` pseudo-observations at the parent's ``shrunk_rate``. Each node
    folds over the counts along its own path, which avoids processing the layers sequentially.
    """
    cases = read_table(spark, data_dir, "applications")
    counts = struct("depth", "hit_known", "hits").alias("node")
    nodes = materialize(
        count_groups(cases, settings, settings.all_depths).select("path", counts)
    )
    path_prefixes = nodes.frame.select(
        "path", explode(own_and_ancestor_paths()).alias("step")
    )
    # Each collected array has one entry per layer, so its size is bounded by the tree depth.
    path_counts = (
        lookup_join(path_prefixes, nodes.renamed("step", "node"), ["step"], "inner")
        .groupBy("path")
        .agg(sort_array(collect_list("node")).alias("trail"))
    )
    root = element_at("trail", 1)
    current_node = element_at("trail", -1)
    shrunk_rate = aggregate(
        F.slice("trail", 2, size("path")),
        try_divide(root.hits, root.hit_known),
        lambda parent_rate, node: (node.hits + prior_rows * parent_rate)
        / (node.hit_known + prior_rows),
    )
    return path_counts.select(
        "path",
        current_node.hit_known.alias("known_rows"),
        current_node.hits.alias("hits"),
        shrunk_rate.alias("shrunk_rate"),
    )


def sampled_tree_preview(
    spark: SparkSession,
    data_dir: str,
    one_in: int = 10,
    layers: int = 3,
    min_drawn: int = 10,
    seed: int = 0,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Preview the top layers of the tree from a random sample of the rows, before a full build.

    Returns groups with at least ``min_drawn`` sampled rows, with their estimated ``size``. Rows are
    sampled by a hash of their file position, so the sample is deterministic regardless of input
    partitioning. Views have no file positions and fall back to a seeded random sample.
    """
    cases = read_table(spark, data_dir, "applications")
    if (position_hash := row_position_hash(cases)) is None:
        sampled = cases.sample(1 / one_in, seed)
    else:
        bucket = pmod(xxhash64(lit(seed), "application_id", position_hash), lit(one_in))
        sampled = cases.withColumn("_lot", bucket).filter("_lot = 0")
    preview_settings = replace(
        settings, features=settings.features[:layers], min_group_size=min_drawn
    )
    return count_groups(
        sampled, preview_settings, preview_settings.all_depths[1:]
    ).select(
        "path",
        col("size").alias("drawn_rows"),
        (col("size") * one_in).alias("size"),
        col("hit_known").alias("known_rows"),
        OutcomeCounts.named().hit_rate.alias("hit_rate"),
    )


def approx_node_applicants(
    spark: SparkSession,
    data_dir: str,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Estimate the number of distinct applicants per node, to within a few percent.

    Applicants can apply repeatedly, so a node may have many cases but few applicants. Each case is
    added only to its cell's HyperLogLog sketch, and the sketches are rolled up like counts.
    """
    applicant_sketch = hll_sketch_agg("applicant_id", _SKETCH_BITS).alias("people")
    cases = read_table(spark, data_dir, "applications")
    cells = aggregate_cells(
        cases, settings.features, [count("*").alias("size"), applicant_sketch]
    )
    nodes = roll_up(
        cells, settings.all_depths[1:], settings.min_group_size, people=hll_union_agg
    )
    return nodes.select(
        "path", "size", hll_sketch_estimate("people").alias("applicants")
    )


def _count_node_sizes(cases: DataFrame, settings: ProfileSettings) -> DataFrame:
    """Build the tree with node sizes only, without outcome statistics."""
    cells = aggregate_cells(cases, settings.features)
    return roll_up(cells, settings.all_depths, settings.min_group_size)


def _build_numbered_tree(
    spark: SparkSession, data_dir: str, settings: ProfileSettings
) -> DataFrame:
    cases = read_table(spark, data_dir, "applications")
    nodes = grow_tree(cases, settings.without_sources())
    return number_nodes(nodes, feature_types(cases, settings.features))
