"""String expressions for identifiers, labels and spelling checks."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bround,
    coalesce,
    concat,
    decode,
    encode,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
    try_divide,
    unhex,
    when,
)

# UTF-16 code units that have a short escape sequence in JSON.
_SHORT_ESCAPES = {
    "0008": r"\b",
    "0009": r"\t",
    "000A": r"\n",
    "000C": r"\f",
    "000D": r"\r",
    "0022": r"\"",
    "005C": r"\\",
}
_NEEDS_ESCAPE = r'["\\]|[^ -~]'


def ascii_json_string(text: Column) -> Column:
    """Encode ``text`` as a quoted JSON string containing only printable ASCII."""
    short_escapes = map_from_arrays(
        lit([*_SHORT_ESCAPES]), lit([*_SHORT_ESCAPES.values()])
    )

    def escape(code_unit: Column) -> Column:
        return coalesce(
            short_escapes[code_unit],
            when(
                code_unit.between("0020", "007E"), decode(unhex(code_unit), "UTF-16BE")
            ),
            concat(lit(r"\u"), translate(code_unit, "ABCDEF", "abcdef")),
        )

    code_units = regexp_extract_all(F.hex(encode(text, "UTF-16BE")), lit("...."), 0)
    escaped = when(
        text.rlike(_NEEDS_ESCAPE), array_join(transform(code_units, escape), "")
    )
    return concat(lit('"'), escaped.otherwise(text), lit('"'))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage such as ``12.500%``; null if ``denominator`` is 0.

    Uses decimal arithmetic so that exact ties round half to even.
    """
    percentage = try_divide(
        (numerator * 100).cast("decimal(18,0)"), denominator.cast("decimal(18,0)")
    )
    return concat(bround(percentage, 3).cast("string"), lit("%"))


def escape_line_breaks(text: Column) -> Column:
    """Replace every line break in ``text`` with a backslash followed by ``n``."""
    return regexp_replace(text, r"\R", r"\\n")


def normalize_name(text: Column) -> Column:
    """Normalize a name for comparison: trim spaces, apply Unicode NFC and lowercase.

    Spark has no Unicode normalization, so this runs as a Python UDF. Apply to distinct values only.
    """

    @arrow_udf("string")
    def normalize_udf(values: pa.Array) -> pa.Array:
        normalized = [
            v and unicodedata.normalize("NFC", v).lower() for v in values.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return normalize_udf(trim(text))
