"""Strict parsing of JSON objects.

Spark's standard JSON readers are permissive: they treat ``"7"`` and ``7`` alike and ignore anything
after the first value. Strings are therefore parsed as variants, which preserve JSON types.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, get, lit, try_parse_json, when, xxhash64


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, keys: Iterable[str]
) -> DataFrame:
    """Add the struct ``output_col``, with a variant per key; null unless ``json_col`` is one object.

    The input is wrapped as ``[TEXT, {"end_mark": HASH}]`` before parsing, where HASH is the hash of
    the text. This sentinel is the second element only if the input is exactly one JSON value.
    """
    sentinel = concat(lit('{"end_mark":'), xxhash64(json_col).cast("string"), lit("}"))
    json_array = concat(lit("["), json_col, lit(","), sentinel, lit("]"))
    fields = ", ".join(f"{key} variant" for key in (*keys, "end_mark"))
    parsed_hash = get("_values", 1)["end_mark"].try_cast("bigint")
    return (
        df.withColumn(
            "_values", try_parse_json(json_array).try_cast(f"array<struct<{fields}>>")
        )
        .withColumn(
            output_col, when(parsed_hash == xxhash64(json_col), get("_values", 0))
        )
        .drop("_values")
    )
