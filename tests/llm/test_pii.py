"""Test PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from coppice.llm import queries
from coppice.llm.boosting import fit_platt_scaling, fit_trees, sigmoid
from coppice.llm.pii import detect_pii, fit_pii_model
from coppice.llm.pii_examples import (
    generate_synthetic_examples,
    generate_synthetic_sentences,
)
from tests.llm.support import (
    bag,
    make_corpus_df,
    edge_case_documents,
    physical_plan,
    sample_rows,
)
from tests.support import frame


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    rev_digits = digits(value)[::-1]
    luhn_sum = sum(rev_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in rev_digits[1::2]
    )
    return 12 <= len(rev_digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def collect_pii_spans(spark, model, texts):
    return sorted(detect_pii(make_corpus_df(spark, enumerate(texts)), model).collect())


def test_rule_based_spans_match_reference(spark, model):
    rng = random.Random(15)
    fragments = [
        *"@.+- _(é😀\n0",
        "a@b.c",
        "4111 1111 1111 1111",
        "1.2.3",
        "255",
        "256",
        "0" * 12,
    ]
    fragments += ["+31 20 555", "0199", "x", "9" * 11]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)]
    for row in collect_pii_spans(spark, model, texts):
        rule_spans = [
            (span.kind, span.start, span.end) for span in row.spans if span.proven
        ]
        assert rule_spans == reference_pii_spans(texts[row.doc_id])
        pii_offsets = {i for span in row.spans for i in range(span.start, span.end)}
        non_pii = "".join(
            char for i, char in enumerate(texts[row.doc_id]) if i not in pii_offsets
        )
        assert re.sub("<[A-Z_]+>", "", row.redacted) == non_pii


def test_classifies_ambiguous_spans_by_format_and_context(spark, model):
    expected = {
        "😀 Please call (212) 555-0147 today.": "😀 Please call <PHONE> today.",
        "Her phone: 2125550147": "Her phone: <PHONE>",
        "Your order: 2125550147": None,
        "He was born 12/03/1984 in a village.": "He was born <BIRTH_DATE> in a village.",
        "The bridge opened 12/03/1984 at 10:30:00.": None,
        "Mail jo [at] example [dot] org or zoé@example.org": "Mail <EMAIL> or <EMAIL>",
        "Send it to GB82 WEST 1234 5698 7654 32, thanks": "Send it to <IBAN>, thanks",
        f'token = "{"9f3a" * 10}"': 'token = "<SECRET>"',
        f"See commit {'9f3a' * 10} for details": None,
        "SSN 078-05-1120 from 2001:db8::8a2e:370": "SSN <NATIONAL_ID> from <IP>",
        "In 1999-2004 it cost 125000 USD, says version 2.0.": None,
    }
    redacted = [row.redacted for row in collect_pii_spans(spark, model, expected)]
    assert redacted == [
        redacted_text or text for text, redacted_text in expected.items()
    ]


def test_precision_and_recall_on_held_out_sentences(spark, model):
    examples = list(generate_synthetic_sentences(1500, seed=1))
    true_spans = {
        (i, *span.values())
        for i, example in enumerate(examples)
        for span in example["spans"]
    }
    rows = collect_pii_spans(spark, model, (example["text"] for example in examples))
    predicted = {
        (row.doc_id, s.kind, s.start, s.end): s.proven
        for row in rows
        for s in row.spans
    }
    model_spans = {
        span for span, is_rule_based in predicted.items() if not is_rule_based
    }
    assert len(true_spans & predicted.keys()) > 0.95 * len(true_spans)
    assert len(true_spans & model_spans) > 0.95 * len(model_spans)


def test_handles_long_runs_and_many_spans(spark, model):
    texts = ["7" * 300_000, "1 " * 150_000, "a" * 300_000 + "@", "a@b" + ".c" * 100_000]
    texts.append("é a@b.org " * 20_000)
    rows = collect_pii_spans(spark, model, texts)
    assert [sum(span.proven for span in row.spans) for row in rows] == [
        0,
        0,
        0,
        1,
        20_000,
    ]
    assert rows[-1].redacted == "é <EMAIL> " * 20_000


def test_handles_edge_cases_without_shuffle_or_python_udfs(spark, model, tmp_path):
    make_corpus_df(spark, edge_case_documents()).write.parquet(f"{tmp_path}/docs")
    result_df = detect_pii(spark.read.parquet(f"{tmp_path}/docs"), model)
    assert not re.search("Exchange|Python", physical_plan(result_df))
    assert bag(result_df.drop("spans")) == bag(
        (doc_id, text or "") for doc_id, text in edge_case_documents()
    )
    assert collect_pii_spans(spark, model, []) == []


def test_tree_margins_match_between_sql_and_python(spark):
    features = np.random.default_rng(16).integers(6, size=(300, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 3)
    trees = fit_trees(features, labels)
    features_df = frame(spark, zip(features.tolist()), "features array<int>")
    margins = [
        margin
        for (margin,) in features_df.selectExpr(trees.as_sql("features")).collect()
    ]
    assert margins == pytest.approx(trees.margins(features).tolist())
    assert (np.array(margins) > 0).tolist() == labels.tolist()


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(17)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_sample_corpus_matches_reference(spark, sample_dir):
    texts = dict(sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        rule_spans = reference_pii_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in rule_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in rule_spans) for kind in RULES
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
