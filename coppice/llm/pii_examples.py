"""Synthetic sentences with annotated PII, for users who have no labelled data of their own.

All values are randomly generated. In a template, ``#`` is a digit, ``%`` a nonzero digit, ``~`` a
hexadecimal digit, ``^`` an uppercase letter, ``*`` a letter or digit and ``&`` a word.
"""

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from coppice.llm.pii_candidates import CONTEXT_KEYWORDS, PII_TYPES
from coppice.operators.frames import literal_rows

_PII_TEMPLATES = {
    "email": (
        "&.&@&.org",
        "&é##@&.&.com",
        "& [at] & [dot] com",
        "&(at)&.net",
        "&.& @ &.com",
    ),
    "ip": (
        "2001:db8:~~~~:~~~:~~~~:~~~~:~~:~~~~",
        "2001:db8::~~~~:~~~",
        "fe80::~~~~:~~~~:~~~~",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0%# ### ####",
        "0% ## ## ## ##",
        "0%########",
        "+% (###) ###-####",
        "+%# ## #### ####",
    ),
    "iban": (
        "DE00 #### #### #### #### ##",
        "NL00^^^^##########",
        "GB00 ^^^^ #### #### #### ##",
    ),
    "national_id": ("###-##-####", "### ## ####"),
    "secret": ("sk_" + "*" * 32, "^^^^" + "*" * 20, "*" * 40),
}
# Templates that count as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("################", "#### #### #### ####"),
    "phone": ("%#########", "%##-####"),
    "national_id": ("%########",),
    "birth_date": ("1#/0%/19##", "19##-0%-2#", "%.%.200#"),
    "secret": ("~" * 32, "~" * 40, "~" * 64),
}
_NON_PII_TEMPLATES = (
    *(
        template
        for templates in _AMBIGUOUS_TEMPLATES.values()
        for template in templates
    ),
    *(
        "19##",
        "%####",
        "%#####",
        "19##-20##",
        "%#.##",
        "%##.###",
        "%# ### ###",
        "%##.###.###",
    ),
    *(
        "978##########",
        "%#############",
        "%#################",
        "%# %# %# %#",
        "%##.%#.###.%##",
    ),
    *(
        "1#:##:##",
        "0#:##:##",
        "^^## #### ####",
        "^^##^^^^####",
        "& @ %#",
        "&@&",
        "& @ &",
    ),
    *("&-&-&-&-20##", "&_&_&_&_v%", "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~"),
)
_NON_PII_PREFIXES = (
    "order",
    "invoice",
    "ISBN",
    "version",
    "serial",
    "tracking",
    "commit",
    "total",
)
_UNITS = ("USD", "km", "bytes", "people", "views", "UTC")
_SEPARATORS = (" ", " ", ": ", " is ", " number ", ' = "')
_FILLER_WORDS = "about after below every found green later maybe notes other river since then".split()
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": string.digits[1:],
    "~": string.hexdigits[:16],
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
    "&": _FILLER_WORDS,
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Return ``count`` synthetic sentences in the schema that ``pii.fit_pii_model`` expects."""
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return literal_rows(spark, generate_synthetic_sentences(count, seed), schema)


def generate_synthetic_sentences(count: int, seed: int) -> Iterator[dict]:
    """Yield labelled sentences, alternating between hard negatives and examples containing PII."""
    rng = random.Random(seed)

    def generate_filler() -> str:
        return " ".join(rng.choices(_FILLER_WORDS, k=rng.randint(1, 4)))

    for i in range(count):
        pii_type = rng.choice(PII_TYPES) if i % 2 else None
        has_keyword = rng.random() < 0.5 or pii_type == "birth_date"
        if pii_type:
            templates = _PII_TEMPLATES.get(pii_type, ()) + (
                _AMBIGUOUS_TEMPLATES.get(pii_type, ()) if has_keyword else ()
            )
            keywords = CONTEXT_KEYWORDS[pii_type].split("|")
            unit = ""
        else:
            templates, keywords = _NON_PII_TEMPLATES, _NON_PII_PREFIXES
            unit = f" {rng.choice(_UNITS)}" if rng.random() < 0.2 else ""
        value = "".join(
            rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))
            for char in rng.choice(templates)
        )
        if not has_keyword or rng.random() < 0.7:
            value = _with_checksum(pii_type, value)
        before = f"{generate_filler()} " + (
            rng.choice(keywords) + rng.choice(_SEPARATORS) if has_keyword else ""
        )
        after = ('"' if before.endswith('"') else unit) + rng.choice(
            ("", ".", f" {generate_filler()}")
        )
        span = {"kind": pii_type, "start": len(before), "end": len(before) + len(value)}
        yield {"text": before + value + after, "spans": [span] if pii_type else []}


def _with_checksum(pii_type: str | None, value: str) -> str:
    if pii_type == "card":
        digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return f"{value[:-1]}{-total % 10}"
    if pii_type == "iban":
        number = "".join(
            str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
        )
        return f"{value[:2]}{98 - int(number) % 97:02}{value[4:]}"
    return value
