"""Jobs on unpruned trees stored as adjacency lists, with multiple trees per table.

Parent references may be dangling or cyclic. Except for the audit and the child statistics, the
jobs only process nodes that are reachable from a root of their own tree.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from coppice.defaults import DEFAULT_PROFILE_SETTINGS
from coppice.functions.paths import feature_types
from coppice.operators.export import number_nodes, to_saved_format
from coppice.operators.forest import Forest, find_broken_links
from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join
from coppice.operators.running import with_row_index
from coppice.operators.tree import grow_tree
from coppice.settings import INBETWEEN, MIN_DEPTH, ProfileSettings
from coppice.sources.outputs import resolve_output_folder, save
from coppice.sources.tables import read_table

_NODE_KEY = ["tree_id", "node_id"]


def save_grown_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProfileSettings = DEFAULT_PROFILE_SETTINGS,
) -> DataFrame:
    """Save the unpruned tree as an adjacency list, so it can be re-pruned without the case table.

    ``grown_tree`` has the same schema as ``saved_trees``. Its ids start after the maximum ids in
    that table, so it can be appended without collisions.
    """
    saved_trees = read_table(spark, data_dir, "saved_trees")
    tree_id, first_id = saved_trees.agg(
        *(zeroifnull(F.max(name)) + 1 for name in _NODE_KEY)
    ).first()
    cases = read_table(spark, data_dir, "applications")
    numbered = number_nodes(
        grow_tree(cases, settings), feature_types(cases, settings.features)
    )
    tree = to_saved_format(numbered, settings.features, tree_id, first_id)
    return save(resolve_output_folder(spark, output_dir) / "grown_tree", tree)


def audit_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure and case counts of the saved trees.

    Returns one row per node and ``fault``: ``orphan`` (missing parent), ``loop`` (part of a cycle),
    ``detached`` (descendant of an orphan or a cycle) or ``overfull`` (case count is less than the
    sum of its children's counts).
    """
    nodes = read_table(spark, data_dir, "saved_trees")
    child_cases = nodes.groupBy("tree_id", col("parent_id").alias("node_id")).agg(
        F.sum(col("total_count").cast("decimal(20,0)")).alias("child_cases")
    )
    count_violations = (
        nodes.join(child_cases, _NODE_KEY)
        .filter("child_cases > total_count")
        .select(*_NODE_KEY, lit("overfull").alias("fault"))
    )
    return find_broken_links(nodes).unionByName(count_violations)


def saved_tree_child_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the number of children, their case count and their types for each parent.

    ``uniform`` is true if all children are leaves of the parent's type, which makes them redundant.
    """
    nodes = read_table(spark, data_dir, "saved_trees")
    parents = nodes.selectExpr(
        "tree_id", "parent_id AS node_id", "true AS is_parent"
    ).distinct()
    child_stats = (
        nodes.join(parents, _NODE_KEY, "left")
        .groupBy("tree_id", col("parent_id").alias("node_id"))
        .agg(
            count("*").alias("children"),
            count_if(col("is_parent").isNull()).alias("leaf_children"),
            F.sum("total_count").alias("child_cases"),
            sort_array(collect_set("profile_type")).alias("child_types"),
        )
    )
    return child_stats.join(nodes, _NODE_KEY).selectExpr(
        "node_id",
        "tree_id",
        *child_stats.columns[2:],
        "leaf_children = children AND child_types = array(profile_type) AS uniform",
    )


def saved_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's path from the root and the size of its subtree.

    ``node_path`` holds the ids from the root to the node, and ``value_path`` the feature values
    below the root. ``leaves`` includes the node itself if it is a leaf; ``descendants`` does not.
    """
    forest = Forest.resolve(
        read_table(spark, data_dir, "saved_trees"), keep=["feature_value"]
    )
    nodes = forest.nodes.frame
    counts = {"descendants": lit(1), "leaves": col("is_leaf").cast("int")}
    subtree_counts = forest.gather(
        forest.with_is_leaf(nodes).withColumns(counts), [*counts], F.sum
    )
    return (
        forest.trails(nodes, ["tree_id", "node_id", "feature_value"])
        .join(subtree_counts, "node_id", "left")
        .selectExpr(
            "node_id",
            "trail[0].tree_id AS tree_id",
            "size(trail) - 1 AS depth",
            "trail.node_id AS node_path",
            "slice(trail.feature_value, 2, size(trail)) AS value_path",
            "coalesce(descendants, 0) AS descendants",
            "coalesce(leaves, 1) AS leaves",
        )
    )


def prune_inbetween_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune inbetween leaves until every leaf is a chance or risk group. No other rule is applied.

    Returns the nodes that are not inbetween, and their ancestors. A tree with only inbetween nodes
    is dropped entirely.
    """
    forest = Forest.resolve(
        read_table(spark, data_dir, "saved_trees"), keep=["profile_type"]
    )
    retained = forest.spanning(col("profile_type") != INBETWEEN)
    return retained.select("node_id", "tree_id", "depth", "profile_type", "is_leaf")


def filter_shallow_leaves(
    spark: SparkSession, data_dir: str, min_depth: int = MIN_DEPTH
) -> DataFrame:
    """Remove leaves defined by too few features, and any branches left empty as a result.

    Returns the nodes with a depth of at least ``min_depth``, and their ancestors. Roots that had no
    children in the input are also retained.
    """
    forest = Forest.resolve(read_table(spark, data_dir, "saved_trees"))
    top_nodes = forest.with_is_leaf(forest.nodes.frame.filter("depth <= 1"))
    childless_roots = top_nodes.filter(f"depth = 0 AND is_leaf AND depth < {min_depth}")
    retained = forest.spanning(col("depth") >= min_depth).unionByName(childless_roots)
    return retained.select("node_id", "tree_id", "parent_id", "depth", "is_leaf")


def prune_saved_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_depth: int = MIN_DEPTH,
) -> DataFrame:
    """Apply both pruning rules to all saved trees and return each node's pruning status.

    ``fate`` is ``branch`` or ``leaf`` for retained nodes, ``neutral`` for pruned inbetween nodes,
    and ``merged`` for other pruned nodes. Retained nodes, including shallow leaves, are written
    unchanged to ``pruned_trees``.
    """
    saved_trees = read_table(spark, data_dir, "saved_trees")
    forest = Forest.resolve(saved_trees, keep=["profile_type"])
    nodes = forest.with_fates(min_depth)
    retained_ids = forest.nodes.select("node_id").derive(
        nodes.filter("remains").select("node_id")
    )
    pruned_trees = saved_trees.join(retained_ids.join_side, "node_id", "left_semi")
    save(resolve_output_folder(spark, output_dir) / "pruned_trees", pruned_trees)

    retained_status = when(col("has_children"), "branch").otherwise("leaf")
    status = when(col("remains"), retained_status).otherwise(col("fate"))
    return nodes.select("node_id", "tree_id", "depth", status.alias("fate"))


def export_saved_tree_profiles(
    spark: SparkSession, data_dir: str, min_depth: int = MIN_DEPTH
) -> DataFrame:
    """Export the numbered profiles of each saved tree, deriving each rule from the leaf's path.

    ``profile_index`` is zero-based within a tree and follows node insertion order. Statistics come
    from the leaf itself, with percentages converted to fractions.
    """
    saved_trees = read_table(spark, data_dir, "saved_trees")
    forest = Forest.resolve(
        saved_trees, keep=["profile_type", "feature", "feature_value"]
    )
    leaves = materialize(forest.with_fates(min_depth).filter("fate = 'profile'")).frame
    numbered = with_row_index(
        leaves.select(*_NODE_KEY), "profile_index", ["node_id"], by=["tree_id"]
    )
    rules = forest.trails(leaves, ["feature", "feature_value"])
    profiles = rules.join(numbered, "node_id").join(
        saved_trees.drop("tree_id"), "node_id"
    )
    return profiles.selectExpr(
        "node_id",
        "tree_id",
        "profile_index",
        "slice(trail.feature, 2, size(trail)) AS feature_names",
        "slice(trail.feature_value, 2, size(trail)) AS feature_values",
        "profile_type",
        "total_count AS size",
        "hit_percentage / 100 AS hit_rate",
        "refusal_percentage / 100 AS refusal_rate",
        "hit_counts",
    )


def absorbed_nodes(
    spark: SparkSession, data_dir: str, min_depth: int = MIN_DEPTH
) -> DataFrame:
    """Map each pruned node to its nearest retained ancestor and the final type of its cases.

    The cases keep a profile only if that ancestor is a profile. If it is a branch, or the whole
    tree is pruned, they become inbetween.
    """
    forest = Forest.resolve(
        read_table(spark, data_dir, "saved_trees"), keep=["profile_type"]
    )
    is_retained = col("remains")
    # Null out each retained node's parent_id so it becomes the root of the nodes merged into it.
    split_nodes = forest.with_fates(min_depth).withColumn(
        "parent_id", when(~is_retained, col("parent_id"))
    )
    subtrees = Forest.resolve(
        split_nodes, keep=["profile_type", "remains", "fate"]
    ).nodes
    roots = subtrees.frame.filter(is_retained).selectExpr(
        "root_id",
        "node_id AS absorbed_by",
        "if(fate = 'profile', profile_type, NULL) AS final_type",
    )
    ancestor_lookup = subtrees.select("root_id", "node_id", "profile_type").derive(
        roots
    )
    return (
        lookup_join(subtrees.frame.filter(~is_retained), ancestor_lookup, ["root_id"])
        .fillna(INBETWEEN, "final_type")
        .selectExpr(
            "node_id",
            "tree_id",
            "absorbed_by",
            "if(absorbed_by IS NULL, NULL, depth) AS levels_up",
            "final_type",
            "final_type != profile_type AS type_changed",
        )
    )
