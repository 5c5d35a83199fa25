"""Test that sequence packing assigns every token exactly once and matches best-fit cost."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest

from coppice.llm import queries
from coppice.llm.packing import pack_bins_by_cost, pack_sequences, transformer_costs
from tests.llm.support import bag, table

COSTS = transformer_costs([64, 128, 256], overhead=4, attention_span=2048)


def make_lengths_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), n_tokens=pa.int64())


def reference_best_fit_cost(sizes, costs, min_new_capacity):
    def cheapest_capacity(load):
        return min(
            (length for length in sorted(costs) if length >= load), key=costs.get
        )

    bins = []
    for size in sizes:
        candidates = [bin_ for bin_ in bins if bin_["room"] >= size]
        if not candidates:
            bins.append(
                {"room": cheapest_capacity(max(size, min_new_capacity)), "load": 0}
            )
        best_bin = min(candidates or bins[-1:], key=lambda bin_: bin_["room"])
        best_bin.update(room=best_bin["room"] - size, load=best_bin["load"] + size)
    return sum(costs[cheapest_capacity(bin_["load"])] for bin_ in bins)


def test_assigns_items_by_best_fit_and_shrinks_last_bin():
    bins, capacities = pack_bins_by_cost([7, 6, 4, 3, 3], {4: 5, 10: 10})
    assert (bins.tolist(), capacities.tolist()) == ([0, 1, 1, 0, 2], [10, 10, 4])


def test_selects_bin_capacity_by_cost():
    assert pack_bins_by_cost([4] * 4, {4: 5, 8: 9})[1].tolist() == [8, 8]
    assert pack_bins_by_cost([4] * 4, {4: 5, 8: 11})[1].tolist() == [4] * 4
    assert pack_bins_by_cost([3], {4: 5, 8: 2})[1].tolist() == [8]


def test_packing_cost_matches_reference_best_fit():
    rng = random.Random(13)
    for _ in range(200):
        costs = {
            length: length * rng.uniform(0.7, 1.3)
            for length in rng.sample(range(5, 60), 3)
        }
        sizes = sorted((rng.randint(1, max(costs)) for _ in range(40)), reverse=True)
        cost = sum(map(costs.get, pack_bins_by_cost(sizes, costs)[1].tolist()))
        assert cost == pytest.approx(
            min(reference_best_fit_cost(sizes, costs, capacity) for capacity in costs)
        )


def test_packs_each_token_once_regardless_of_input_order(spark):
    rng = random.Random(14)
    rows = [(doc_id, int(rng.lognormvariate(4, 1)) + 1) for doc_id in range(2000)]
    rows += [
        (-1, 256),
        (-2, 257),
        (-3, 100_000),
        (None, 5),
        (None, 6),
        *[(7, 40)] * 1000,
    ]
    empty_docs = [(-4, 0), (-5, None)]
    plan = pack_sequences(
        make_lengths_df(spark, rows + empty_docs), COSTS, shard_pieces=500
    ).collect()

    assert bag(piece[:4] for piece in plan) == bag(
        (doc_id, start // 256, start, min(256, size - start))
        for doc_id, size in rows
        for start in range(0, size, 256)
    )
    sequences = defaultdict(list)
    for piece in sorted(plan, key=lambda piece: piece.sequence_offset):
        sequences[piece.sequence_id, piece.sequence_tokens, piece.capacity].append(
            piece
        )
    for (_, load, capacity), pieces in sequences.items():
        offsets = accumulate((piece.n_tokens for piece in pieces), initial=0)
        assert [*(piece.sequence_offset for piece in pieces), load] == list(offsets)
        assert capacity == min(length for length in COSTS if length >= load)
    _, loads, capacities = zip(*sequences)
    assert sum(loads) > 0.98 * sum(capacities)
    assert bag(
        pack_sequences(make_lengths_df(spark, rows[::-1]), COSTS, shard_pieces=500)
    ) == bag(plan)


def test_duplicate_rows_are_balanced_across_shards(spark):
    plan_df = pack_sequences(
        make_lengths_df(spark, [(1, 10)] * 25_000), COSTS, shard_pieces=5000
    )
    shard_counts = Counter(piece.sequence_id % 5 for piece in plan_df.collect())
    assert shard_counts.total() == 25_000 and max(shard_counts.values()) < 5500


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(make_lengths_df(spark, []), COSTS).collect() == []


def test_packs_all_tokens_in_sample_corpus(spark, sample_dir):
    packed_df = (
        queries.packed_sequences(spark, sample_dir).groupBy("doc_id").sum("n_tokens")
    )
    expected_df = queries.token_counts(spark, sample_dir).selectExpr(
        "doc_id", "n_tokens + 1"
    )
    assert bag(packed_df) == bag(expected_df)
