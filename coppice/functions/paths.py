"""Feature paths: the feature values of a case or group, as an array of strings.

A path identifies a tree node, and its prefixes identify the node's ancestors. Spark treats nulls
at the same index in two arrays as equal, so grouping and joining on paths is null-safe per element.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    lit,
    nullif,
    replace,
    substring_index,
    try_element_at,
)
from pyspark.sql.types import BooleanType, DataType


class PathEncoding(NamedTuple):
    """SQL expressions for the length of ``path``, its first ``depth`` values, and the root path."""

    length: str
    prefix: str
    root: str


ARRAY_ENCODING = PathEncoding(
    length="size(path)", prefix="slice(path, 1, depth)", root="array()"
)
TEXT_ENCODING = PathEncoding(
    length="octet_length(path) - octet_length(replace(path, '/', ''))",
    prefix="substring_index(path, '/', depth + 1)",
    root="''",
)


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def feature_types(cases_df: DataFrame, features: Sequence[str]) -> dict[str, DataType]:
    """Return the data type of each feature, in feature order."""
    return {name: cases_df.schema[name].dataType for name in features}


def feature_path(cases_df: DataFrame, features: Sequence[str]) -> Column:
    """Build each case's full path. Integers become digit strings, booleans ``True`` or ``False``."""
    value_exprs = [
        (
            f"CASE {quoted(name)} WHEN true THEN 'True' WHEN false THEN 'False' END"
            if isinstance(data_type, BooleanType)
            else f"CAST({quoted(name)} AS string)"
        )
        for name, data_type in feature_types(cases_df, features).items()
    ]
    return expr(f"array({', '.join(value_exprs)})")


def path_to_text(length: int) -> Column:
    """Encode a ``path`` of ``length`` values as a compact string such as ``/study/desk``.

    Slashes and percent signs are percent-encoded, and null is encoded as a single ``%``, so
    distinct paths never collide.
    """
    values = (get("path", index) for index in range(length))
    escaped = (
        _replace_literal(_replace_literal(value, "%", "%25"), "/", "%2F")
        for value in values
    )
    return concat_ws("/", lit(""), *(coalesce(value, lit("%")) for value in escaped))


def path_from_text(max_length: int) -> Column:
    """Decode a string-encoded ``path`` into an array."""
    prefixes = (
        substring_index("path", "/", depth + 1) for depth in range(1, max_length + 1)
    )
    escaped = (
        nullif(substring_index(prefix, "/", -1), lit("%")) for prefix in prefixes
    )
    values = (
        _replace_literal(_replace_literal(value, "%2F", "/"), "%25", "%")
        for value in escaped
    )
    return F.slice(array(*values), 1, expr(TEXT_ENCODING.length))


def cast_path_values(data_types: Sequence[DataType]) -> list[Column]:
    """Cast ``path`` values to their original types so 2 sorts before 12; null if out of range."""
    return [
        get("path", index).cast(data_type) for index, data_type in enumerate(data_types)
    ]


def values_at(indices: Sequence[int]) -> Column:
    """Select the ``path`` values at ``indices``, giving the path for a different feature order."""
    values_sql = ", ".join(f"get(path, {index})" for index in indices)
    return expr(f"CAST(array({values_sql}) AS array<string>)")


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Look up the name at the zero-based ``index``."""
    return get(lit(list(names)).cast("array<string>"), index)


def last_value() -> Column:
    """Return the last element of ``path``, or null for the root."""
    return try_element_at("path", lit(-1))


def parent_path() -> Column:
    """Return ``path`` without its last element, or null for the root."""
    return expr("CASE WHEN size(path) > 0 THEN slice(path, 1, size(path) - 1) END")


def ancestor_paths() -> Column:
    """Return every proper prefix of ``path``, starting from the root."""
    return expr("transform(path, (value, place) -> slice(path, 1, place))")


def own_and_ancestor_paths() -> Column:
    """Return every prefix of ``path``, from the root to the path itself."""
    return array_append(ancestor_paths(), col("path"))


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
