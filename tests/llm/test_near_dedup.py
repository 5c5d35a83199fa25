"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from coppice.llm import queries
from coppice.llm.components import connected_components
from coppice.llm.minhash import MinHashConfig, MinHashSketcher
from coppice.llm.near_dedup import find_near_duplicates, remove_near_duplicates
from tests.llm.support import (
    bag,
    make_corpus_df,
    id_order,
    edge_case_documents,
    random_text,
    sample_rows,
    random_words,
)
from tests.support import frame


def shingles(text, shingle_size):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {" ".join(words[start : start + shingle_size]) for start in starts}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(
    rows, shingle_size, is_candidate_pair=lambda left, right: True
):
    distinct = sorted(set(rows), key=lambda row: id_order(row[0]))
    shingle_sets = [shingles(text, shingle_size) for _, text in distinct]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if 0 < 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right))
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
        and is_candidate_pair(distinct[i][1], distinct[j][1])
    ]
    roots = reference_connected_components(range(len(distinct)), edges)
    for idx in map(distinct.index, rows):
        yield distinct[idx][0], len(shingle_sets[idx]), distinct[roots[idx]][0], roots[
            idx
        ] == idx


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = random_text(rng, 1)
    return edited


def near_duplicate_edge_cases():
    rng = random.Random(3)
    passage = random_words(rng, 60)
    edit_chain = [random_words(rng, 80)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, passage, rng.randint(0, 5)) for _ in range(60)),
        *(random_words(rng, rng.randint(1, 25)) + passage for _ in range(60)),
        *[random_words(rng, 10)] * 50,
        *(
            text.split()
            for text in ("a b c d e", "A b c d e f", "É t é", "é t é", "One", "ONE")
        ),
    ]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts))]


@pytest.mark.usefixtures("either_size")
def test_edit_chains_and_skewed_buckets_match_brute_force(spark):
    rows = near_duplicate_edge_cases() + edge_case_documents()
    result_df = find_near_duplicates(
        make_corpus_df(spark, rows), MinHashConfig(shingle_words=2)
    )
    assert bag(result_df) == bag(brute_force_near_dedup(rows, 2))


def test_links_near_duplicates_dissimilar_to_bucket_representative(spark):
    single_band_config = MinHashConfig(shingle_words=2, bands=1, band_size=1)
    rows = near_duplicate_edge_cases()
    texts = [text for _, text in rows]
    sketches = MinHashSketcher(single_band_config).sketch(pa.array(texts))
    buckets = dict(zip(texts, sketches["buckets"].to_pylist()))
    expected = brute_force_near_dedup(
        rows, 2, lambda left, right: buckets[left] == buckets[right]
    )
    assert bag(
        find_near_duplicates(make_corpus_df(spark, rows), single_band_config)
    ) == bag(expected)


@pytest.mark.parametrize("threshold", [0.8, 0.2])
def test_similarity_threshold_is_inclusive_across_document_sizes(spark, threshold):
    rows = []
    for pair_id, size in enumerate(range(5, 1500, 35)):
        union = [f"{pair_id}-{i}" for i in range(size)]
        n_shared = round(size * threshold)
        rows += [
            (2 * pair_id, " ".join(union)),
            (2 * pair_id + 1, " ".join(union[:n_shared])),
        ]
    config = MinHashConfig(1, threshold, bands=200, band_size=1)
    actual = find_near_duplicates(make_corpus_df(spark, rows), config).collect()
    assert all(row.component_id == row.doc_id // 2 * 2 for row in actual)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert bag(queries.near_duplicates(spark, sample_dir)) == bag(
        brute_force_near_dedup(rows, 2)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = random_text(random.Random(4), 100)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (4, None),
        (5, None),
        (6, "x"),
    ]
    docs_df = make_corpus_df(spark, rows)
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert bag(deduped_df.select("doc_id", "text")) == bag(
        [(2, text), (4, None), (5, None), (6, "x")]
    )


@pytest.mark.parametrize("size", [10, 100, 1000])
def test_minhash_collision_rate_approximates_jaccard_similarity(size):
    rng = random.Random(5)
    sketcher = MinHashSketcher(MinHashConfig(1, bands=240, band_size=1))
    collision_rates = []
    for _ in range(40):
        union = random_words(rng, size)
        texts = pa.array(
            [" ".join(union[size // 10 :]), " ".join(union[: -size // 10])]
        )
        left, right = np.array(sketcher.sketch(texts)["buckets"].to_pylist())
        collision_rates.append((left == right).mean())
    assert np.mean(collision_rates) == pytest.approx(0.8, abs=0.02)


def test_connected_components_on_long_paths_and_random_edges(spark):
    rng = random.Random(6)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *(rng.choices(range(200, 400), k=2) for _ in range(150)),
    ]
    roots_df = connected_components(frame(spark, edges, "a long, b long")).frame
    expected = reference_connected_components(range(400), edges).items()
    assert bag(roots_df) == bag((node, root) for node, root in expected if node != root)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).collect() == []
