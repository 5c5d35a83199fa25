"""Test that exact deduplication matches grouping by text, even with hash collisions."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from coppice.llm.exact_dedup import find_exact_duplicates
from coppice.llm.hash_directory import HashDirectory
from coppice.operators.frames import materialize
from tests.llm.support import (
    bag,
    make_corpus_df,
    id_order,
    edge_case_documents,
    random_text,
)
from tests.support import frame


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    for normalized, members in groups.items():
        canonical = min(
            members, key=lambda member: (-len(member[1]), id_order(member[0]))
        )
        digest = hashlib.sha256(normalized.encode()).hexdigest()
        yield from (
            (doc[0], canonical[0], len(members), doc == canonical, digest)
            for doc in members
        )


def documents_with_duplicates():
    rng = random.Random(2)
    texts = [random_text(rng, 5) for _ in range(60)]
    separators = rng.choices(["", " ", "\n", " \t"], k=150)
    variants = (rng.choice(texts).replace(" ", separator) for separator in separators)
    return [
        *enumerate([*variants, *["a hot text"] * 120, "A hot text", "a hot\u00a0text"])
    ]


@pytest.mark.usefixtures("either_size")
def test_duplicate_groups_match_reference(spark):
    rows = documents_with_duplicates() + edge_case_documents()
    result_df = find_exact_duplicates(make_corpus_df(spark, rows), bucket_capacity=30)
    assert bag(result_df) == bag(reference_exact_dedup(rows))


def test_resolves_hash_collisions_by_chaining(spark, tmp_path):
    rows = documents_with_duplicates()
    result_df = find_exact_duplicates(
        make_corpus_df(spark, rows), str(tmp_path), bucket_capacity=8, key_bits=5
    )
    assert bag(result_df) == bag(reference_exact_dedup(rows))

    entries_df = spark.read.parquet(f"{tmp_path}/buckets").selectExpr(
        "*", "_metadata.file_name"
    )
    keys_by_bucket = defaultdict(set)
    files_by_bucket = defaultdict(set)
    for entry in entries_df.collect():
        keys_by_bucket[entry.bucket].add(entry.key)
        files_by_bucket[entry.bucket].add(entry.file_name)
    assert entries_df.filter("link > 1").count() > 0
    assert max(map(len, keys_by_bucket.values())) <= 8
    assert max(map(len, files_by_bucket.values())) == 1


def test_splits_only_buckets_over_capacity(spark):
    keys = materialize(
        frame(spark, [(0b0000,), (0b0001,), (0b0010,), (0b1000,)], "key long")
    )
    directory = HashDirectory.grow(keys, key_bits=4, capacity=2)
    assert directory.global_depth == 3
    depths = [slot.depth for slot in sorted(directory.slots.frame.collect())]
    assert depths == [3, 3, 2, 2, 1, 1, 1, 1]
    assert dict(bag(directory.locate(keys.frame).select("key", "bucket")).keys()) == {
        0b0000: 0b0000,
        0b0001: 0b0000,
        0b0010: 0b0010,
        0b1000: 0b1000,
    }


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_corpus_df(spark, [])).collect() == []
