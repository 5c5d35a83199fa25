"""Table content fingerprints that are independent of row order and file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, sha2, zeroifnull

from coppice.functions.paths import quoted


def row_hash(df: DataFrame) -> Column:
    """Hash all columns into a decimal wide enough to sum over any table without overflow.

    Spark's hash skips nulls, so each value is hashed together with a null flag. Hashes are summed
    rather than XORed so that duplicate rows do not cancel out.
    """
    hash_inputs = (f"{quoted(name)} IS NULL, {quoted(name)}" for name in df.columns)
    return expr(f"CAST(xxhash64({', '.join(hash_inputs)}) AS decimal(28,0))")


def fingerprint(df: DataFrame, row_count: Column, hash_sum: Column) -> Column:
    """Return a SHA-256 hex digest of the schema of ``df``, the row count and the row hash sum."""
    schema_string = lit(df.schema.simpleString())
    return sha2(concat_ws(" ", schema_string, row_count, zeroifnull(hash_sum)), 256)
