"""Match cases against rules using only equi-joins.

The *shape* of a rule is the set of features it references. Even a large rule set has few shapes:
one per depth, plus a few for manually written rules. Each case is looked up once per shape, keyed
by its values for those features, so the cost per case does not grow with the number of rules.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from coppice.functions.paths import feature_path
from coppice.operators.frames import SizedFrame, materialize
from coppice.operators.joins import lookup_join, salted_join
from coppice.settings import INBETWEEN
from coppice.sources.schemas import check_categorical

# A longer chain of joins compiles to a method that is too large for the JVM to optimise.
_MAX_CHAINED_JOINS = 8


def with_rule_key(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``rule_key`` to published profiles, and drop those that no case can match.

    The key is the shape followed by the values in feature order, so a rule on the first and third
    feature has a key like ``["0,2", "study", "north"]``. A rule cannot match if it is empty,
    references an unknown feature, or has conflicting values for a feature.
    """
    feature_names = lit(list(features))

    def to_term(entry: Column) -> Column:
        index = zeroifnull(array_position(feature_names, entry["name"])) - 1
        return struct(index.alias("place"), entry["value"].alias("value"))

    indices = col("_terms.place")
    values = col("_terms.value")
    shape = array_join(indices.cast("array<string>"), ",")
    return (
        profiles.withColumn(
            "_terms", sort_array(array_distinct(transform("features", to_term)))
        )
        .filter((array_min(indices) >= 0) & (array_distinct(indices) == indices))
        .withColumn("rule_key", array_prepend(values, shape))
        .drop("_terms")
    )


@dataclass(frozen=True)
class RuleBook:
    """Rules indexed for matching against the feature paths of cases or groups.

    Attributes:
        rules: One row per ``by`` and ``rule_key``. The ``rule`` struct holds a ``rank`` followed
            by the output fields. The best match is the one with the smallest struct.
        keys: One function per shape that builds the join key from a path.
        by: Additional join columns, such as the rule set that a row is matched against.
        depths: For tree nodes, the ascending depths that correspond to ``keys``.
    """

    rules: SizedFrame
    keys: tuple[Callable[[Column | str], Column], ...]
    by: tuple[str, ...]
    depths: tuple[int, ...] = ()

    @classmethod
    def of_published(
        cls, profiles: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ) -> Self:
        """Build from published profiles, ranked by most entries, then lowest ``profile_id``."""
        rule = struct((-size("features")).alias("rank"), "profile_id", "profile_type")
        rules = materialize(
            with_rule_key(profiles, features)
            .groupBy(*by, "rule_key")
            .agg(F.min(rule).alias("rule")),
            shapes=collect_set(get("rule_key", 0)),
        )
        shapes = sorted(rules.totals["shapes"]) or ["0"]
        return cls(
            rules,
            tuple(partial(_shape_key, shape=shape) for shape in shapes),
            tuple(by),
        )

    @classmethod
    def of_paths(
        cls, nodes: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Self:
        """Build from tree nodes, which match paths by prefix. The longest prefix ranks first."""
        rule = struct((-size("path")).alias("rank"), *columns)
        rules = materialize(
            nodes.select(*by, col("path").alias("rule_key"), rule.alias("rule")),
            depths=collect_set(size("rule_key")),
        )
        depths = sorted(rules.totals["depths"]) or [0]
        key_funcs = tuple(partial(F.slice, start=1, length=n) for n in depths)
        return cls(rules, key_funcs, tuple(by), tuple(depths))

    def across_sets(self) -> Self:
        """Return a copy whose ``all_matches`` outputs the ``by`` columns instead of joining on them."""
        return replace(self, by=())

    def all_matches(self, df: DataFrame, path: Column | str = "path") -> DataFrame:
        """Return one row per input row and matching rule, with ``rule_key`` and ``rule``.

        Paths must contain all features.
        """
        return lookup_join(
            self._probes(df, path), self.rules, [*self.by, "rule_key"], "inner"
        )

    def best_per(
        self, df: DataFrame, columns: Sequence[str], path: Column | str = "path"
    ) -> DataFrame:
        """Return one row per distinct value of ``columns``, with the best ``rule`` or null.

        Uses one join and one aggregation, regardless of the number of shapes.
        """
        if not self.rules.fits_broadcast:
            # Salting cannot separate identical rows, so deduplicate before the shuffle.
            df = materialize(df.distinct()).frame
        return (
            lookup_join(self._probes(df, path), self.rules, [*self.by, "rule_key"])
            .filter("rule IS NOT NULL OR _shape = 0")
            .groupBy(*columns)
            .agg(F.min("rule").alias("rule"))
        )

    def with_best(
        self, df: DataFrame, name: str, path: Column | str = "path"
    ) -> DataFrame:
        """Add each row's best matching rule as the struct column ``name``, or null if none match.

        A small rule book is joined once per shape, which needs no shuffle or state. For a large
        one, each distinct path is matched once and the best matches are joined back.
        """
        is_small = self.rules.fits_broadcast and len(self.keys) <= _MAX_CHAINED_JOINS
        if is_small or df.isStreaming:
            return self._join_per_shape(df, name, path)

        if self.depths:
            path = self.keys[-1](path)
        df = df.withColumn("_path", col(path) if isinstance(path, str) else path)
        join_keys = [*self.by, "_path"]
        best_matches = self._winners(df.select(*join_keys)).renamed(*join_keys, name)
        return lookup_join(df, best_matches, join_keys).drop("_path")

    def with_type(self, df: DataFrame, name: str = "profile_type") -> DataFrame:
        """Add the best matching rule's profile type as ``name``, defaulting to ``INBETWEEN``."""
        profile_type = coalesce(col(name)["profile_type"], lit(INBETWEEN))
        return self.with_best(df, name).withColumn(name, profile_type)

    def _winners(self, paths: DataFrame) -> SizedFrame:
        """Return the best ``rule`` for each distinct ``by`` and ``_path`` that has a match.

        For a tree, paths must not exceed its maximum depth. A path is only looked up at that
        depth, and otherwise inherits the best match of its prefix, which many paths share.
        """
        join_keys = paths.columns
        if len(self.depths) < 2 or self.rules.fits_broadcast:
            return materialize(
                self.best_per(paths, join_keys, "_path").filter("rule IS NOT NULL")
            )

        is_deepest = size("rule_key") == self.depths[-1]
        deepest = self.rules.derive(self.rules.frame.filter(is_deepest))
        shallower = self.rules.derive(self.rules.frame.filter(~is_deepest))
        parent_book = replace(
            self, rules=shallower, keys=self.keys[:-1], depths=self.depths[:-1]
        )
        prefix = parent_book.keys[-1]("_path")
        prefix_keys = [*self.by, "_start"]

        distinct_paths = materialize(paths.distinct()).frame
        inherited = parent_book._winners(distinct_paths.withColumn("_path", prefix))
        direct = distinct_paths.join(
            deepest.renamed(*join_keys, "rule").join_side, join_keys, "left"
        )
        matched = salted_join(
            direct.withColumn("_start", prefix),
            inherited.frame.toDF(*prefix_keys, "_inherited"),
            prefix_keys,
            keys_like=distinct_paths.withColumn("_start", prefix),
        )
        best_matches = matched.select(
            *join_keys, coalesce("rule", "_inherited").alias("rule")
        )
        return materialize(best_matches.filter("rule IS NOT NULL"))

    def _probes(self, df: DataFrame, path: Column | str) -> DataFrame:
        keys = array(*(key_func(path) for key_func in self.keys))
        return df.select("*", posexplode(keys).alias("_shape", "rule_key"))

    def _join_per_shape(
        self, df: DataFrame, name: str, path: Column | str
    ) -> DataFrame:
        join_keys = [*self.by, "_rule_key"]
        match_cols = [f"_rule_{i}" for i in range(len(self.keys))]
        for key_func, match_col in zip(self.keys, match_cols):
            rules = self.rules.renamed(*join_keys, match_col)
            df = lookup_join(
                df.withColumn("_rule_key", key_func(path)), rules, join_keys
            )
        best_match = least(*match_cols) if len(match_cols) > 1 else col(match_cols[0])
        return df.withColumn(name, best_match).drop("_rule_key", *match_cols)


def assign(cases: DataFrame, rule_book: RuleBook, features: Sequence[str]) -> DataFrame:
    """Assign the best matching published profile to each row of a batch or streaming DataFrame.

    Adds ``profile_id``, ``profile_type`` and ``depth`` (the number of entries in the rule). They
    default to null, ``INBETWEEN`` and 0. ``features`` must be those used to build ``rule_book``.
    """
    check_categorical(cases, features)
    matched = rule_book.with_best(cases, "_winner", feature_path(cases, features))
    return _unpack_best_match(matched, "_winner")


def assign_once(
    cases: DataFrame,
    rule_book: RuleBook,
    features: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Like ``assign``, but deduplicate cases and keep only ``columns``. Batch input only.

    ``columns`` must uniquely identify a case. The aggregation that selects the best rule also
    removes duplicates, so features that are not in ``columns`` are never shuffled.
    """
    check_categorical(cases, features)
    projected = cases.select(*dict.fromkeys((*columns, *rule_book.by, *features)))
    return _unpack_best_match(
        rule_book.best_per(projected, columns, feature_path(cases, features)), "rule"
    )


def join_profile_metrics(
    profiles: DataFrame, features: Sequence[str], rule_metrics: DataFrame
) -> DataFrame:
    """Left join published profiles to ``rule_metrics`` on ``rule_key``.

    The metrics are added as the struct ``figures``. Duplicate rules get the same metrics.
    """
    metrics = materialize(rule_metrics.select("rule_key", struct("*").alias("figures")))
    keys = with_rule_key(profiles, features).select("profile_id", "rule_key")
    matched = lookup_join(keys, metrics, ["rule_key"], "inner").drop("rule_key")
    return profiles.join(matched, "profile_id", "left")


def _shape_key(path: Column | str, shape: str) -> Column:
    return array(lit(shape), *(get(path, int(index)) for index in shape.split(",")))


def _unpack_best_match(matched: DataFrame, match_col: str) -> DataFrame:
    rule = col(match_col)
    assignment = {
        "profile_id": rule["profile_id"],
        "profile_type": coalesce(rule["profile_type"], lit(INBETWEEN)),
        "depth": zeroifnull(-rule["rank"]),
    }
    return matched.withColumns(assignment).drop(match_col)
