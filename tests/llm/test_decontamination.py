"""Test decontamination against a brute-force comparison of windows and benchmark items."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coppice.llm import queries
from coppice.llm.decontamination import detect_contamination, remove_contaminated
from coppice.llm.leak_search import ContaminationRule, ContaminationIndex
from coppice.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.support import (
    bag,
    make_corpus_df,
    edge_case_documents,
    random_text,
    sample_rows,
    table,
    random_words,
)


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def shingles(text):
    words = re.findall(r"[^\W_]+", text.casefold())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def best_window_overlap(text, item):
    def weight(counts):
        return sum(len("".join(shingle)) for shingle in counts.elements())

    item_counts = Counter(shingles(item))
    doc_shingles = shingles(text)
    windows = (
        Counter(doc_shingles[i : i + item_counts.total()])
        for i in range(len(doc_shingles))
    )
    return max(
        (weight(item_counts & window) for window in windows), default=0
    ) / weight(item_counts)


def test_fingerprints_match_bitwise_majority_vote():
    features = np.random.default_rng(8).integers(2**64, size=5000, dtype=np.uint64)
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    for size, fingerprints in window_fingerprints(features, [1, 13, 255]).items():
        votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
        majority = (2 * votes > size).astype(np.uint64) << np.arange(
            64, dtype=np.uint64
        )
        assert fingerprints.tolist() == majority.sum(axis=1).tolist()


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(9)
    indexed = [rng.getrandbits(64) for _ in range(150)] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 15)) for n in range(600)
    )
    query_fingerprints = [rng.choice(indexed) ^ mask for mask in flip_masks]
    index = HammingIndex(np.array(indexed, np.uint64), radius)
    assert index.near(np.array(query_fingerprints, np.uint64)) == {
        (query_idx, entry_idx)
        for query_idx, query in enumerate(query_fingerprints)
        for entry_idx, fingerprint in enumerate(indexed)
        if (query ^ fingerprint).bit_count() <= radius
    }


def test_detects_edited_and_truncated_copies_with_exact_similarity():
    rng = random.Random(10)
    items = [random_words(rng, size) for size in (*range(5, 90, 2), 400)]
    texts = []
    for i in range(600):
        edited = list(items[i % len(items)])
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
        start = rng.choice([0, rng.randint(0, len(edited) // 4)])
        texts.append(
            " ".join(
                random_words(rng, rng.randint(0, 30))
                + edited[start:]
                + random_words(rng, 9)
            )
        )
    items = list(map(" ".join, items))

    pairs = [(row, row % len(items)) for row in range(len(texts))]
    exact_scores = {
        (row, item): best_window_overlap(texts[row], items[item]) for row, item in pairs
    }
    expected = {pair: score for pair, score in exact_scores.items() if score >= 0.8}
    actual = ContaminationIndex(items, ContaminationRule()).leaks(texts)
    assert 200 < len(expected) < 550
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.98 * len(expected)
    assert {pair for pair, score in expected.items() if score == 1} <= actual.keys()


@pytest.mark.usefixtures("either_size")
def test_decontaminates_edge_cases_with_multi_block_benchmark(spark):
    rng = random.Random(11)
    first = random_text(rng, 20) + " straße"
    second = random_text(rng, 40)
    chinese = "这是一个用来测试的句子"
    items = [(7, first), (3, first), (3, first), (None, second), (9, chinese)]
    items += [(4, None), (5, ""), (6, "one")]
    contaminated = [
        (1, f"{random_text(rng, 100_000)} {first.upper().replace(' ', '!!\n')}"),
        (2, f"“{second}”, {first}"),
        (None, second),
        (None, second),
        (908, f"前面{chinese}后面"),
    ]
    partial_matches = [(3, first[: len(first) // 2]), (4, first[len(first) // 2 :])]
    clean = edge_case_documents() + partial_matches
    docs_df = make_corpus_df(spark, contaminated + clean)
    assert bag(
        detect_contamination(docs_df, make_benchmark_df(spark, items), block_bytes=300)
    ) == bag(
        [(1, True, 2, 3, 1.0), (2, True, 3, 3, 1.0), (908, True, 1, 9, 1.0)]
        + [(None, True, 1, None, 1.0)] * 2
        + [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean]
    )
    clean_df = remove_contaminated(docs_df, make_benchmark_df(spark, items))
    assert clean_df.dtypes == docs_df.dtypes
    assert bag(clean_df.select("doc_id", "text")) == bag(clean)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    items = {
        text: set(shingles(text))
        for (text,) in sample_rows(sample_dir, "benchmark", "text")
    }
    expected = set()
    for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        doc_shingles = set(shingles(text))
        if any(
            doc_shingles & items[item] and best_window_overlap(text, item) >= 0.8
            for item in items
        ):
            expected.add(doc_id)
    actual = queries.benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    assert expected and {row.doc_id for row in actual} == expected


def test_empty_corpus_or_benchmark_yields_no_contamination(spark):
    assert (
        detect_contamination(
            make_corpus_df(spark, []), make_benchmark_df(spark, [(1, "a b c d e")])
        ).collect()
        == []
    )
    assert (
        remove_contaminated(
            make_corpus_df(spark, [(1, "a b c d e")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
