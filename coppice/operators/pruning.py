"""Prune a tree to its profiles.

Pruning is defined by two rules, applied until a fixed point is reached:

1. Remove inbetween leaves.
2. From the minimum depth down, remove children that are all leaves of their parent's type.

The remaining leaves at the minimum depth or deeper are the profiles.

The result can be computed from the unpruned tree without iterating. A node is *typed* if it is not
inbetween, and a *type transition* (the ``turn`` column) if it is typed and its parent has a
different type.

* The first rule removes exactly the nodes whose subtree contains no typed node.
* The second rule never removes a transition, and therefore never removes its ancestors. If a node
  has no transition below it, all descendants left by the first rule share its type and are merged
  into it.

A node therefore keeps its children if and only if there is a transition below it, and pruning takes
a fixed number of joins on the nodes, regardless of tree depth.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from coppice.functions.paths import ancestor_paths, parent_path
from coppice.operators.frames import SizedFrame, materialize
from coppice.operators.joins import lookup_join
from coppice.operators.tree import grow_tree
from coppice.settings import INBETWEEN, MIN_DEPTH, ProfileSettings

# Given nodes and column names, returns each ancestor's column maxima over its descendants.
MaxBelow = Callable[[DataFrame, Sequence[str]], DataFrame]


def find_profiles(
    cases: DataFrame,
    settings: ProfileSettings,
    extra_aggs: Sequence[Column] = (),
    counted: DataFrame | None = None,
) -> DataFrame:
    """Build and prune the tree, and return its profiles with the ``grow_tree`` schema."""
    nodes = grow_tree(cases, settings, settings.profile_depths, extra_aggs, counted)
    return select_profiles(nodes, settings.min_depth)


def select_profiles(
    nodes: DataFrame, min_depth: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the nodes that become profiles. No returned path is a prefix of another."""
    # A typed node is a transition whether its parent is inbetween or missing, so inbetween nodes
    # can be filtered out first.
    typed_nodes = nodes.filter(col("profile_type") != INBETWEEN)
    return (
        with_fates(typed_nodes, min_depth, by)
        .filter("fate = 'profile'")
        .select(*nodes.columns)
    )


def prune_tree(nodes: DataFrame, min_depth: int = MIN_DEPTH) -> DataFrame:
    """Return the nodes retained by both pruning rules, with their statistics unchanged."""
    return with_fates(nodes, min_depth).filter("remains").select(*nodes.columns)


def drop_shallow_leaves(nodes: DataFrame, min_depth: int = MIN_DEPTH) -> DataFrame:
    """Drop leaves above ``min_depth`` and any branches left empty. A root-only tree is kept."""
    tree = materialize(nodes, depth=F.max("depth"))
    if not tree.totals["depth"]:
        return tree.frame
    deep_nodes = tree.frame.filter(col("depth") >= min_depth)
    ancestors = (
        deep_nodes.filter(col("depth") == min_depth)
        .select(explode(ancestor_paths()).alias("path"))
        .distinct()
    )
    return deep_nodes.unionByName(tree.frame.join(ancestors, "path"))


def with_is_leaf(nodes: DataFrame) -> DataFrame:
    """Add an ``is_leaf`` column that is true for nodes with no child in ``nodes``."""
    tree = materialize(nodes)
    parents = tree.frame.select(
        parent_path().alias("path"), lit(False).alias("is_leaf")
    )
    flagged_nodes = tree.frame.join(
        tree.derive(parents.distinct()).join_side, "path", "left"
    )
    return flagged_nodes.fillna(True, "is_leaf")


def with_fates(
    nodes: DataFrame | SizedFrame, min_depth: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``with_pruning_status`` columns to nodes keyed by ``path``, with one tree per ``by``.

    The nodes are read several times, so they are checkpointed unless they already are.
    """

    def max_over_descendants(
        descendants: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        return (
            descendants.select(*by, explode(ancestor_paths()).alias("path"), *columns)
            .groupBy(*by, "path")
            .agg(*(F.max(name).alias(name) for name in columns))
        )

    checkpointed = nodes if isinstance(nodes, SizedFrame) else materialize(nodes)
    return with_pruning_status(
        checkpointed, "path", parent_path(), max_over_descendants, min_depth, by
    )


def with_pruning_status(
    nodes: SizedFrame,
    key: str,
    parent_key: Column,
    max_over_descendants: MaxBelow,
    min_depth: int | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each node's pruning status. ``key`` may be a path or a numeric ID.

    ``remains``, ``has_children``
        Whether the node, and any of its children, are retained by both pruning rules.
    ``fate``
        For a pruned node, ``neutral`` if it is inbetween and ``merged`` otherwise. For a retained
        node, ``profile``, ``branch`` if it is an ancestor of a profile, or ``shallow`` if only the
        depth filter removes it.
    """
    depth = col("depth")
    profile_type = col("profile_type")
    is_typed = profile_type != INBETWEEN
    keyed_nodes = nodes.frame.withColumn("_parent", parent_key)
    parent_join_keys = [*by, "_parent"]

    parent_types = nodes.select(*by, key, "profile_type").renamed(
        *parent_join_keys, "_parent_type"
    )
    typed_nodes = lookup_join(
        keyed_nodes.filter(is_typed), parent_types, parent_join_keys
    ).withColumns(
        {"turn": ~profile_type.eqNullSafe(col("_parent_type")), "typed_depth": depth}
    )
    # For each node with typed descendants: whether any is a transition, and their maximum depth.
    stat_columns = ["turn", "typed_depth"]
    descendant_stats = materialize(
        max_over_descendants(typed_nodes, stat_columns).select(
            *by, key, struct(*stat_columns).alias("_below")
        )
    )
    enriched_nodes = lookup_join(
        keyed_nodes,
        descendant_stats.renamed(*parent_join_keys, "_below_parent"),
        parent_join_keys,
    )
    enriched_nodes = enriched_nodes.join(descendant_stats.join_side, [*by, key], "left")

    max_typed_depth = col("_below.typed_depth")
    has_typed_descendant = max_typed_depth.isNotNull()
    parent_keeps_children = (depth <= min_depth) | expr("_below_parent.turn IS TRUE")
    is_retained = (is_typed | has_typed_descendant) & parent_keeps_children
    has_children = when(depth < min_depth, has_typed_descendant).otherwise(
        expr("_below.turn IS TRUE")
    )
    status = (
        when(~is_retained, when(is_typed, "merged").otherwise("neutral"))
        .when(has_children & (max_typed_depth >= min_depth), "branch")
        .when((depth >= min_depth) & (depth > 0), "profile")
        .otherwise("shallow")
    )
    status_columns = {
        "remains": is_retained,
        "has_children": has_children,
        "fate": status,
    }
    return enriched_nodes.withColumns(status_columns).drop(
        "_parent", "_below", "_below_parent"
    )
