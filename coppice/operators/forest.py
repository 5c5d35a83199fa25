"""Traversal of trees stored as adjacency lists (parent links).

Links are resolved by pointer jumping: each node points to an ancestor and merges that ancestor's
state into its own. Each pass makes two hops, tripling the distance covered, so two passes resolve
trees of depth 8 and nine passes resolve depth 19,000. No tree has to fit in a single task,
regardless of size or depth, and dangling links and cycles are tolerated.

The traversal state has these columns:

``_next``
    The next ancestor to look up, or null once traversal has finished.
``root_id``, ``depth``
    The highest node found so far and the number of links followed. A dangling link makes the depth
    null.
``_near``
    The nearest ancestors. For typical trees this includes all ancestors.
``_far``
    For deeper trees, two skip links per additional pass, as in a skip list.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from coppice.operators.frames import SizedFrame, materialize
from coppice.operators.joins import lookup_join
from coppice.operators.pruning import with_pruning_status

_HOPS = 2
# Number of initial passes that record every ancestor in ``_near``, up to 27 ancestors in total.
_LISTING_PASSES = 3
_REACHED_ROOT = "_next IS NULL AND depth IS NOT NULL"


@dataclass(frozen=True)
class Forest:
    """The nodes reachable from a root with the same ``tree_id``, with ``depth`` and ``root_id``.

    ``node_id`` must be unique across trees. A root has a null ``parent_id``. Any ``subset``
    argument must contain rows of ``nodes`` with all their columns.
    """

    nodes: SizedFrame
    long_link_levels: int

    @classmethod
    def resolve(cls, links: DataFrame, keep: Sequence[str] = ()) -> Self:
        """Build a forest from parent links, retaining the columns in ``keep``."""
        state, passes = _resolve_roots(links, keep)
        return cls(
            state.derive(state.frame.filter(_REACHED_ROOT)),
            max(passes - _LISTING_PASSES, 0),
        )

    def gather(
        self,
        subset: DataFrame,
        columns: Sequence[str],
        aggregate: Callable[[str], Column] = F.max,
    ) -> DataFrame:
        """Aggregate ``columns`` (max or sum) over each ancestor's descendants in ``subset``."""

        def combine(df: DataFrame) -> DataFrame:
            return df.groupBy("node_id").agg(
                *(aggregate(name).alias(name) for name in columns)
            )

        return self._send_up(subset, columns, combine)

    def spanning(self, predicate: Column) -> DataFrame:
        """Return the subtree of nodes matching ``predicate`` and their ancestors, with ``is_leaf``."""
        matched = self.nodes.frame.filter(predicate).withColumn("is_leaf", lit(False))
        nodes = self._leaves_unless(self.nodes.frame, self.gather(matched, ["is_leaf"]))
        return nodes.filter(predicate | ~col("is_leaf"))

    def with_is_leaf(self, subset: DataFrame) -> DataFrame:
        """Add ``is_leaf``, which is true for nodes with no children in ``subset``."""
        parents = subset.selectExpr(
            "parent_id AS node_id", "false AS is_leaf"
        ).distinct()
        return self._leaves_unless(subset, parents)

    def trails(self, subset: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Collect ``columns`` along the path from the root to each ``subset`` node as ``trail``."""
        start_nodes = subset.withColumn("_start", col("node_id"))
        path_nodes = self._send_up(start_nodes, ["_start"], lambda df: df)
        path_nodes = path_nodes.unionByName(start_nodes.select("node_id", "_start"))
        node_attributes = self.nodes.select(
            *dict.fromkeys(("node_id", "depth", *columns))
        )
        return (
            lookup_join(path_nodes, node_attributes, ["node_id"], "inner")
            .groupBy("_start")
            .agg(sort_array(collect_list(struct("depth", *columns))).alias("trail"))
            .withColumnRenamed("_start", "node_id")
        )

    def with_fates(self, min_depth: int) -> DataFrame:
        """Add the ``with_pruning_status`` columns. The nodes must have kept ``profile_type``."""
        return with_pruning_status(
            self.nodes, "node_id", col("parent_id"), self.gather, min_depth
        )

    def _leaves_unless(self, subset: DataFrame, internal_nodes: DataFrame) -> DataFrame:
        leaf_flags = self.nodes.select("node_id", "depth").derive(internal_nodes)
        return subset.join(leaf_flags.join_side, "node_id", "left").fillna(
            True, "is_leaf"
        )

    def _send_up(
        self,
        subset: DataFrame,
        columns: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Propagate each row's ``columns`` to every ancestor of its node exactly once.

        Every distance decomposes uniquely into at most one skip link per level plus one jump to a
        ``_near`` ancestor. ``combine`` may partially aggregate rows at intermediate nodes.
        """
        links = self.nodes.select("node_id", "_near", "_far")
        for level in range(self.long_link_levels):
            targets_sql = (
                f"array_append(slice(_far, {level * _HOPS + 1}, {_HOPS}), node_id)"
            )
            propagated = combine(
                subset.selectExpr(f"explode({targets_sql}) AS node_id", *columns)
            )
            subset = lookup_join(
                materialize(propagated).frame, links, ["node_id"], "inner"
            )
        return combine(subset.selectExpr("explode(_near) AS node_id", *columns))


def find_broken_links(links: DataFrame) -> DataFrame:
    """Return the nodes that are unreachable from any root, with the reason in ``fault``.

    An ``orphan`` references a missing parent, a ``loop`` node is part of a cycle, and a
    ``detached`` node is a descendant of either.
    """

    def get_targets(state: SizedFrame) -> SizedFrame:
        unresolved = state.frame.filter("_next IS NOT NULL")
        nodes = unresolved.selectExpr("tree_id", "_next AS node_id", "true AS in_loop")
        return materialize(nodes.distinct())

    # Continue pointer jumping for unreachable nodes only. Their set of targets shrinks with every
    # pass until it contains only nodes in cycles.
    all_nodes, _ = _resolve_roots(links)
    unreachable = materialize(all_nodes.frame.filter(f"NOT ({_REACHED_ROOT})"))
    cycle_candidates = get_targets(unreachable)
    previous_count = None
    while cycle_candidates.rows not in (0, previous_count):
        unreachable = materialize(_jump_pointers(unreachable, still_listing=False))
        cycle_candidates, previous_count = (
            get_targets(unreachable),
            cycle_candidates.rows,
        )

    # Outside a cycle, a node is its own ``root_id`` only if its parent was never found.
    fault = (
        when(col("in_loop"), "loop")
        .when(col("root_id") == col("node_id"), "orphan")
        .otherwise("detached")
    )
    flagged = unreachable.frame.join(
        cycle_candidates.join_side, ["tree_id", "node_id"], "left"
    )
    return flagged.select("node_id", fault.alias("fault"), "tree_id")


def _resolve_roots(
    links: DataFrame, keep: Sequence[str] = ()
) -> tuple[SizedFrame, int]:
    """Resolve the root of every reachable node. Return the final state and the number of passes."""
    state = links.selectExpr(
        "tree_id",
        "node_id",
        "parent_id",
        *keep,
        "node_id AS root_id",
        "if(parent_id IS NULL, 0, 1) AS depth",
        "parent_id AS _next",
        "if(parent_id IS NULL, array(), array(parent_id)) AS _near",
        "CAST(array() AS array<bigint>) AS _far",
    )
    passes = 0
    while True:
        # Depths are contiguous, so if no node is at the maximum depth resolvable so far, the
        # unresolved nodes will never reach a root.
        at_max_depth = expr(f"_next IS NULL AND depth = {(_HOPS + 1) ** passes - 1}")
        checkpoint = materialize(
            state, climbing=count("_next"), deepest=count_if(at_max_depth)
        )
        if not checkpoint.totals["climbing"] or not checkpoint.totals["deepest"]:
            return checkpoint, passes
        state = _jump_pointers(checkpoint, still_listing=passes < _LISTING_PASSES)
        passes += 1


def _jump_pointers(checkpoint: SizedFrame, still_listing: bool) -> DataFrame:
    """Run one pass, merging the state of its ``_next`` ancestors into each unresolved node."""
    updates = {
        "root_id": "coalesce(_up.root_id, root_id)",
        "depth": "depth + _up.depth",
        "_next": "_up._next",
    }
    if still_listing:
        updates["_near"] = "concat(_near, _up._near)"
    else:
        updates["_far"] = "array_append(_far, _next)"
    hop_columns = {
        name: expr(f"if(_next IS NULL, {name}, {sql})") for name, sql in updates.items()
    }

    join_keys = ["tree_id", "_next"]
    projected = checkpoint.select("tree_id", "node_id", *updates)
    packed = projected.frame.select("tree_id", "node_id", struct(*updates))
    ancestor_lookup = projected.derive(packed).renamed(*join_keys, "_up")
    state = checkpoint.frame
    for hop in range(_HOPS):
        if hop and not ancestor_lookup.fits_broadcast:
            # Checkpoint so that sampling for hot keys does not recompute the previous hop's join.
            state = materialize(state).frame
        state = (
            lookup_join(state, ancestor_lookup, join_keys)
            .withColumns(hop_columns)
            .drop("_up")
        )
    return state
