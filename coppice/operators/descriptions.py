"""Human-readable profile descriptions for case workers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from coppice.functions.paths import name_at
from coppice.functions.text import format_percent
from coppice.settings import ProfileSettings

_TEMPLATE = (
    "A %s profile for applications where %s. Of %d past cases, %s had a hit and %s were refused. "
    "Sources of the hits: %s."
)


def describe_profiles(
    profiles: DataFrame, settings: ProfileSettings, labels: Mapping[str, str]
) -> DataFrame:
    """Add a ``description`` and a breakdown of each profile's hits by source.

    ``source_labels`` and ``source_hits`` list the sources with at least one hit, by descending hit
    count. ``top_share`` is the top source's share of those hits. Labels default to the source name.
    """
    sources = col("_sources")
    hits = col("_sources.hits")
    source_texts = transform(
        sources, lambda x: format_string("%s (%d)", x.label, x.hits)
    )
    description = format_string(
        _TEMPLATE,
        "profile_type",
        _format_rule(settings.features),
        "size",
        _format_share("hits", "hit_known"),
        _format_share("refusals", "refusal_known"),
        when(size(sources) > 0, array_join(source_texts, ", ")).otherwise("none"),
    )
    total_hits = aggregate(
        hits, lit(0).cast("bigint"), lambda total, count: total + count
    )
    columns = {
        "source_labels": sources["label"],
        "source_hits": hits,
        "top_share": try_divide(array_max(hits), total_hits),
        "description": description,
    }
    ranked = profiles.withColumn(
        "_sources", _rank_sources(settings.source_columns, labels)
    )
    return ranked.withColumns(columns).drop("_sources")


def _rank_sources(names: Sequence[str], labels: Mapping[str, str]) -> Column:
    def build_source(hits: Column, index: Column) -> Column:
        return struct(
            (-hits).alias("rank"),
            name_at(names, index).alias("name"),
            name_at([labels.get(name, name) for name in names], index).alias("label"),
            hits.alias("hits"),
        )

    return sort_array(
        F.filter(transform("source_counts", build_source), lambda x: x.hits > 0)
    )


def _format_rule(features: Sequence[str]) -> Column:
    def format_condition(value: Column, index: Column) -> Column:
        text = coalesce(concat(lit('"'), value, lit('"')), lit("not given (null)"))
        return concat_ws(" is ", name_at(features, index), text)

    return array_join(transform("path", format_condition), ", ")


def _format_share(count_col: str, total_col: str) -> Column:
    return coalesce(
        format_percent(col(count_col), col(total_col)), lit("an unknown share")
    )
