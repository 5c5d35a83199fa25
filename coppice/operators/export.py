"""Numbering, hashing, styling and export formats for nodes and profiles."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    get,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType

from coppice.functions.paths import (
    feature_types,
    last_value,
    name_at,
    parent_path,
    cast_path_values,
)
from coppice.functions.text import ascii_json_string, escape_line_breaks, format_percent
from coppice.functions.times import moment
from coppice.operators.frames import materialize
from coppice.operators.joins import lookup_join
from coppice.operators.pruning import with_is_leaf
from coppice.operators.running import with_row_index
from coppice.settings import CHANCE, INBETWEEN, RISK, STORED_COLUMNS, ProfileSettings

FeatureTypes = Mapping[str, DataType]

# Node colours for tree diagrams.
ROOT_COLOR = "lightblue"
TYPE_COLORS = {CHANCE: "springgreen", INBETWEEN: "yellow", RISK: "red"}


def number_nodes(nodes: DataFrame, types: FeatureTypes) -> DataFrame:
    """Add a 0-based ``node_number``, a 1-based ``layer_position`` and ``parent_number``.

    Nodes are ordered by depth and then by path values cast to their feature types, nulls first.
    """
    start_exprs = (
        f"min(if(depth = {depth}, node_number, NULL))"
        for depth in range(len(types) + 1)
    )
    numbered = materialize(
        with_row_index(nodes, "node_number", _tree_order(types)),
        layer_starts=expr(f"array_compact(array({', '.join(start_exprs)}))"),
    )
    layer_start = lit(list(numbered.totals["layer_starts"]))[col("depth")]
    parents = numbered.frame.selectExpr(
        "path AS _parent", "node_number AS parent_number"
    )
    children = numbered.frame.withColumns(
        {
            "_parent": parent_path(),
            "layer_position": col("node_number") - layer_start + 1,
        }
    )
    return lookup_join(children, numbered.derive(parents), ["_parent"]).drop("_parent")


def hash_nodes(nodes: DataFrame, types: FeatureTypes) -> DataFrame:
    """Add ``node_hash`` and ``parent_hash``, which identify a group consistently across runs.

    The hash is the MD5 of a JSON object with the group's feature names and typed values.
    """
    # Escape strings once for the whole path to keep the query plan small.
    escaped = nodes.withColumn("_quoted", transform("path", ascii_json_string))
    members = []
    for index, (name, value) in enumerate(
        zip(types, cast_path_values(list(types.values())))
    ):
        is_string = isinstance(types[name], StringType)
        json_value = get("_quoted", index) if is_string else value.cast("string")
        json_key = lit(f"{json.dumps(name)}: ")
        members.append(concat(json_key, coalesce(json_value, lit("null"))))

    def hash_path(depth: str) -> Column:
        return expr(
            f"md5('{{' || array_join(slice(_members, 1, {depth}), ', ') || '}}')"
        )

    return (
        escaped.withColumn("_members", array(*members))
        .withColumn("node_hash", hash_path("depth"))
        .withColumn("parent_hash", when(col("depth") > 0, hash_path("depth - 1")))
        .drop("_quoted", "_members")
    )


def style_nodes(numbered_nodes: DataFrame, caption: str) -> DataFrame:
    """Return the colours and single-line label of each node. ``caption`` labels the root."""
    is_non_root = col("depth") > 0
    colors = map_from_arrays(lit([*TYPE_COLORS]), lit([*TYPE_COLORS.values()]))
    color = when(is_non_root, colors[col("profile_type")])
    hit_text = format_percent(col("hits"), col("hit_known"))
    refusal_text = format_percent(col("refusals"), col("refusal_known"))
    label = format_string(
        "%s\n%s\n\nhits: %s\nrefusals: %s\ncases: %s",
        "node_number",
        coalesce("node_value", lit("(no value)")),
        coalesce("hit_text", lit("unknown")),
        coalesce("refusal_text", lit("unknown")),
        "size",
    )
    display_columns = {
        "node_value": last_value(),
        "size": col("size"),
        "fill_color": color.otherwise(ROOT_COLOR),
        "edge_color": color,
        "hit_text": when(is_non_root, hit_text),
        "refusal_text": when(is_non_root, refusal_text),
    }
    return numbered_nodes.withColumns(display_columns).select(
        "node_number",
        "parent_number",
        *display_columns,
        escape_line_breaks(when(is_non_root, label).otherwise(caption)).alias("label"),
    )


def export_profiles(
    tree: DataFrame, settings: ProfileSettings, cases: DataFrame
) -> DataFrame:
    """Return the leaves of ``tree``, excluding the root, in the published format.

    Only the schema of ``cases`` is used, to determine which features sort numerically.
    """
    leaves = with_is_leaf(tree).filter("is_leaf AND depth > 0")
    return to_published_format(
        leaves, settings, feature_types(cases, settings.features)
    )


def to_saved_format(
    numbered_nodes: DataFrame, features: Sequence[str], tree_id: int, root_id: int
) -> DataFrame:
    """Convert nodes to the ``saved_trees`` adjacency list schema. IDs start at ``root_id``."""
    return numbered_nodes.select(
        (col("node_number") + root_id).alias("node_id"),
        lit(tree_id).cast("bigint").alias("tree_id"),
        (col("parent_number") + root_id).alias("parent_id"),
        name_at(features, col("depth") - 1).alias("feature"),
        last_value().alias("feature_value"),
        "profile_type",
        col("size").alias("total_count"),
        (col("hit_rate") * 100).alias("hit_percentage"),
        (col("refusal_rate") * 100).alias("refusal_percentage"),
        col("source_counts").alias("hit_counts"),
    )


def to_published_format(
    profiles: DataFrame, settings: ProfileSettings, types: FeatureTypes
) -> DataFrame:
    """Convert profiles to the published schema, with a ``profile_index`` and named features.

    The two ``_percentage`` columns hold fractions, to match previously published profile sets.
    """

    def build_condition(value: Column, index: Column) -> Column:
        return struct(
            name_at(settings.features, index).alias("name"), value.alias("value")
        )

    def build_source_count(hits: Column, index: Column) -> Column:
        return struct(
            name_at(settings.source_columns, index).alias("source"), hits.alias("hits")
        )

    return with_row_index(profiles, "profile_index", _tree_order(types)).select(
        "profile_index",
        transform("path", build_condition).alias("features"),
        transform("source_counts", build_source_count).alias("hit_counts"),
        col("hit_rate").alias("hit_percentage"),
        col("refusal_rate").alias("refusal_percentage"),
        "size",
        "profile_type",
    )


def run_time() -> Column:
    """Return the current UTC timestamp as a literal, so it is constant across rows and retries."""
    return moment(datetime.now(UTC).replace(tzinfo=None))


def with_provenance(
    profiles: DataFrame,
    settings: ProfileSettings,
    dataset: str,
    dataset_version: int | None,
) -> DataFrame:
    """Add provenance columns: creation time, settings, and the source dataset and its version."""
    values = vars(settings) | {"source_columns": list(settings.source_columns)}
    return profiles.withColumns(
        {
            "created_at": run_time(),
            "parameter_set": lit(settings.parameter_set),
            "dataset": lit(dataset),
            "dataset_version": lit(dataset_version).cast("bigint"),
            **{
                name: lit(values[name]).cast(dtype)
                for name, dtype in STORED_COLUMNS.items()
            },
        }
    )


def _tree_order(types: FeatureTypes) -> list[Column]:
    return [col("depth"), *cast_path_values(list(types.values()))]
