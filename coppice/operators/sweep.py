"""Prune one tree for many build variants at once.

Builds that differ in thresholds, or in which cases they include, share the same tree structure;
only the node types differ. Each node therefore stores one bit per variant in two bitmasks, one for
chance and one for risk, and the rules of ``coppice.operators.pruning`` are applied to 64 variants
at a time with bitwise operations. A grid of builds then shuffles no more rows than a single build.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    lit,
    struct,
    transform,
    when,
)

from coppice.functions.outcomes import THRESHOLDS_SCHEMA, OutcomeCounts
from coppice.functions.paths import ancestor_paths, parent_path
from coppice.operators.frames import SizedFrame, literal_structs, materialize
from coppice.operators.joins import lookup_join
from coppice.settings import CHANCE, INBETWEEN, RISK, ProfileSettings

_WORD_BITS = 64


@dataclass(frozen=True)
class SweepResult:
    """The result of a sweep. ``variant`` is the 0-based index into the list of variants.

    Attributes:
        groups: The input groups, read from a checkpoint.
        profiles: One row per ``variant`` and profile: the group's columns and its ``profile_type``.
        roots: One root row per variant, if the groups include the root. Same schema as ``profiles``.
    """

    groups: DataFrame
    profiles: DataFrame
    roots: DataFrame

    def sum_over_all_cases(
        self, by: Sequence[str], counts: Mapping[str, Column]
    ) -> DataFrame:
        """Sum ``counts`` per ``by``, over both the profiles and the unmatched cases.

        Unmatched cases appear as inbetween, with an empty path. Profiles do not overlap, so the
        unmatched counts are the root counts minus the profile counts.
        """
        sign = col("sign")
        # Each profile adds to its own row and subtracts from the root's row.
        signed_profiles = self.profiles.withColumn(
            "sign", explode(lit([1, -1]))
        ).withColumns(
            {
                "path": when(sign > 0, col("path")).otherwise(array()),
                "profile_type": when(sign > 0, col("profile_type")).otherwise(
                    INBETWEEN
                ),
            }
        )
        return (
            signed_profiles.unionByName(self.roots.withColumn("sign", lit(1)))
            .groupBy(*by)
            .agg(*(F.sum(sign * count).alias(name) for name, count in counts.items()))
        )


def sweep_variants(
    groups: DataFrame, type_exprs: Sequence[Column], min_depth: int
) -> SweepResult:
    """Find the profiles among ``groups`` for each expression in ``type_exprs``.

    Each expression gives a group's type in one variant, or null if the group is absent from it. The
    descendants of an absent group are also absent, so it is pruned like an inbetween group.
    """
    return _run_sweep(groups, array(*type_exprs), len(type_exprs), min_depth)


def sweep_thresholds(
    groups: DataFrame, variants: Sequence[ProfileSettings]
) -> SweepResult:
    """Like ``sweep_variants``, for any number of settings varying only thresholds and group size."""
    thresholds = literal_structs(map(asdict, variants), THRESHOLDS_SCHEMA)
    types = transform(thresholds, OutcomeCounts.named().profile_type)
    return _run_sweep(groups, types, len(variants), variants[0].min_depth)


def _run_sweep(
    groups: DataFrame, types: Column, num_variants: int, min_depth: int
) -> SweepResult:
    max_word_index = (num_variants - 1) // _WORD_BITS
    nodes = materialize(
        groups.withColumn("_types", types)
        .selectExpr("*", f"explode(sequence(0, {max_word_index})) AS _word")
        .withColumns({"_chance": _type_bitmask(CHANCE), "_risk": _type_bitmask(RISK)})
        .drop("_types")
    )
    profiles = (
        _with_profile_mask(nodes, min_depth)
        .filter("_profile != 0")
        .selectExpr(
            "*", f"explode(sequence(0, {min(num_variants, _WORD_BITS) - 1})) AS _bit"
        )
        .filter("getbit(_profile, _bit) = 1")
        .selectExpr(
            *groups.columns,
            f"_word * {_WORD_BITS} + _bit AS variant",
            f"if(getbit(_chance, _bit) = 1, '{CHANCE}', '{RISK}') AS profile_type",
        )
    )
    checkpointed_groups = nodes.frame.filter("_word = 0").selectExpr(*groups.columns)
    roots = checkpointed_groups.filter("depth = 0").selectExpr(
        "*",
        f"explode(sequence(0, {num_variants - 1})) AS variant",
        f"'{INBETWEEN}' AS profile_type",
    )
    return SweepResult(checkpointed_groups, profiles, roots)


def _type_bitmask(profile_type: str) -> Column:
    """Return a bitmask of the variants in ``_word`` for which the node has ``profile_type``."""
    word_types = f"slice(_types, _word * {_WORD_BITS} + 1, {_WORD_BITS})"
    append_bit = (
        f"(bits, type) -> shiftleft(bits, 1) | if(type = '{profile_type}', 1, 0)"
    )
    return expr(f"aggregate(reverse({word_types}), 0L, {append_bit})")


def _with_profile_mask(nodes: SizedFrame, min_depth: int) -> DataFrame:
    """Return nodes typed in any variant, with a bitmask of the variants where they are profiles.

    A profile is typed, has no type transition below it, and has a parent that keeps its children.
    """
    parent_join_keys = ["_word", "_parent_path"]
    typed_nodes = nodes.frame.filter(
        f"(_chance | _risk) != 0 AND depth >= {max(min_depth, 1)}"
    )
    parents = typed_nodes.select("_word", "path", struct("_chance", "_risk")).toDF(
        *parent_join_keys, "_up"
    )
    parent_masks = nodes.select("_word", "path", "_chance", "_risk").derive(parents)
    typed_nodes = typed_nodes.withColumn("_parent_path", parent_path())

    transition_mask = expr(
        "(_chance & ~coalesce(_up._chance, 0)) | (_risk & ~coalesce(_up._risk, 0))"
    )
    transitions_below = materialize(
        lookup_join(typed_nodes, parent_masks, parent_join_keys)
        .select(
            "_word",
            explode(ancestor_paths()).alias("path"),
            transition_mask.alias("_turns"),
        )
        .filter(f"_turns != 0 AND size(path) >= {min_depth}")
        .groupBy("_word", "path")
        .agg(bit_or("_turns").alias("_turn_below"))
    )
    retained_mask = f"if(depth <= {min_depth}, ~0L, coalesce(_turn_below_parent, 0))"
    return (
        lookup_join(
            typed_nodes,
            transitions_below.renamed(*parent_join_keys, "_turn_below_parent"),
            parent_join_keys,
        )
        .join(transitions_below.join_side, ["_word", "path"], "left")
        .selectExpr(
            "*",
            f"(_chance | _risk) & {retained_mask} & ~coalesce(_turn_below, 0) AS _profile",
        )
    )
