"""Candidate span generation and feature extraction for PII detection.

Everything runs as SQL over arrays within a single row. No pattern uses unbounded backtracking or
recursion, so long runs of letters or digits are matched in linear time.
"""

from dataclasses import dataclass

from coppice.llm.array_sql import let, string_literal, prefix_scan

# PII types in tie-breaking order, each with the keywords that typically precede it.
CONTEXT_KEYWORDS = {
    "email": "email|mail|contact|write|reach",
    "ip": "ip|ipv6|host|client|server|login",
    "card": "card|visa|mastercard|amex|credit|paid|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "national_id": "ssn|social security|taxpayer|passport|national id",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "secret": "token|key|secret|password|bearer",
}
PII_TYPES = tuple(CONTEXT_KEYWORDS)

# Keywords before a number, and units after it, that suggest it is not PII.
_NON_PII_KEYWORDS = "order|invoice|isbn|version|serial|tracking|ticket|part|item|commit|sha256|checksum|total"
_UNITS = "usd|eur|euros|dollars|km|kg|bytes|people|units|views|am|pm|utc"

_CONTEXT_CHARS = 32
_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_LUHN = f"""
    aggregate(
        transform(
            split(reverse({_DIGITS}), ''),
            (digit, place) -> (ascii(digit) - 48) * (1 + place % 2)),
        0, (total, n) -> total + if(n > 9, n - 9, n)) % 10 = 0"""
_MOD_97 = """
    aggregate(
        regexp_extract_all(substr(span.value, 5) || left(span.value, 4), '[0-9A-Z]', 0), 0,
        (rest, sign) -> (rest * if(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97) = 1"""


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans from the leftmost non-overlapping matches of ``pattern``.

    ``proof`` is an optional validation rule, written as a SQL predicate on ``span.value``. If set,
    a match is PII exactly when it passes the rule. Otherwise the model classifies the match.
    """

    kind: str
    pattern: str
    proof: str | None = None


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(span.value, '[.]'), part -> ifnull(try_cast(part AS int) <= 255, false))",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"if(length({_DIGITS}) BETWEEN 12 AND 19, {_LUHN}, false)",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\pL\d._%+-])[\pL\d._%+-]{1,64}+ ?(?:@|[\[(]at[\])]) ?[\pL\d-]{1,63}+"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\pL\d-]{1,63}+){0,5}",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card", r"(?<![\w.])\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{1,7}|\d{6}\1\d{5})(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)[ .-]?)?"
        r"\d{2,5}(?:[ .-]?\d{2,4}){1,4}(?!\w|[.-]\d)",
    ),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w.-])\d{3}([ -]?)\d\d\1\d{4}(?!\w|[.-]\d)"
    ),
    CandidateGenerator(
        "birth_date", r"(?<![\w.-])(?:\d\d?([./-])\d\d?\1\d{4}|\d{4}-\d\d-\d\d)(?!\w)"
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{20,}+"),
)

# Every generator requires one of these characters, so a text with none is skipped after one scan.
_PREFILTER_PATTERN = r"[0-9@:\[(]"


def _count(pattern: str) -> str:
    return f"least(regexp_count(span.value, {string_literal(pattern)}), 64)"


def _regex_feature(field: str, pattern: str) -> str:
    return f"int(span.{field} RLIKE {string_literal(pattern)})"


def _keyword_feature(field: str, keywords: str) -> str:
    return _regex_feature(field, rf"(?iu)(?<!\pL)(?:{keywords})(?!\pL)")


def _case_by_pii_type(values: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN '{pii_type}' THEN {value}" for pii_type, value in values.items()
    )
    return f"CASE span.kind {cases} ELSE 0 END"


_FEATURE_EXPRESSIONS = {
    **{f"is_{pii_type}": f"int(span.kind = '{pii_type}')" for pii_type in PII_TYPES},
    "digits": _count(r"\d"),
    "letters": _count(r"\pL"),
    "capitals": _count("[A-Z]"),
    "digit_groups": _count(r"\d+"),
    "dots": _count(r"(?i)\.|[\[(]dot"),
    "dashes": _count("[_-]"),
    "colons": _count(":"),
    "spaces": _count(" "),
    "dialling_prefix": _regex_feature("value", r"^[+(0]"),
    "card_issuer": _regex_feature("value", "^[3-6]"),
    "checksum": _case_by_pii_type({"card": f"int({_LUHN})", "iban": f"int({_MOD_97})"}),
    "announced": _case_by_pii_type(
        {
            pii_type: _keyword_feature("before", keywords)
            for pii_type, keywords in CONTEXT_KEYWORDS.items()
        }
    ),
    "names_a_thing": _keyword_feature("before", _NON_PII_KEYWORDS),
    "has_a_unit": _regex_feature("after", rf"(?i)^ ?(?:[%€$]|(?:{_UNITS})(?!\pL))"),
    "assigned": _regex_feature("before", r"""[=:] ?["']?\z"""),
    "digits_before": _regex_feature("before", r"\d[ .-]?\z"),
    "digits_after": _regex_feature("after", r"^[ .-]?(?:\d|\z)"),
}

# SQL for the feature vector of a candidate ``span``, as an array of small integers.
FEATURES_SQL = f"array({', '.join(_FEATURE_EXPRESSIONS.values())})"

# SQL for whether a candidate ``span`` passes its generator's validation rule; null if it has none.
VALIDATION_SQL = "CASE span.generator {} END".format(
    " ".join(
        f"WHEN {i} THEN {generator.proof}"
        for i, generator in enumerate(GENERATORS)
        if generator.proof
    )
)


def candidate_spans_sql(text: str) -> str:
    """Build SQL for the array of all candidate spans in ``text``, which must not be null.

    Each span has ``generator``, ``kind``, ``start`` and ``end`` in code points, its ``value``, and
    the context ``before`` and ``after`` it. Offsets are computed from the lengths of the matches
    and of the gaps between them.
    """

    def build_matches_sql(index: int, generator: CandidateGenerator) -> str:
        pattern = string_literal(generator.pattern)
        result_struct = (
            f"named_struct('generator', {index}, 'kind', '{generator.kind}', 'matches', matches,"
            f" 'gaps', if(size(matches) > 0, split({text}, {pattern}), array()))"
        )
        return let(
            "matches", f"regexp_extract_all({text}, {pattern}, 0)", result_struct
        )

    all_results = ", ".join(
        build_matches_sql(*entry) for entry in enumerate(GENERATORS)
    )
    offset_deltas = (
        "transform(found.matches, (match, i) -> length(found.gaps[i]) + length(match))"
    )
    spans = f"""
        transform(found.matches, (match, i) -> named_struct(
            'generator', found.generator,
            'kind', found.kind,
            'start', ends[i + 1] - length(match),
            'end', ends[i + 1],
            'value', match,
            'before', right(found.gaps[i], {_CONTEXT_CHARS}),
            'after', left(found.gaps[i + 1], {_CONTEXT_CHARS})))"""
    spans_with_offsets = let(
        "ends", prefix_scan(offset_deltas, "so_far + value"), spans
    )
    non_empty_results = (
        f"filter(array({all_results}), found -> size(found.matches) > 0)"
    )
    candidates = (
        f"flatten(transform({non_empty_results}, found -> {spans_with_offsets}))"
    )
    return (
        f"if({text} RLIKE {string_literal(_PREFILTER_PATTERN)}, {candidates}, array())"
    )
