"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from coppice.llm import documents
from coppice.llm.batches import offsets
from coppice.llm.token_counts import count_tokens
from coppice.llm.tokenizer import Tokenizer
from coppice.operators.frames import materialize

_COPIES_PER_ROW = 10_000

_PLAN_SCHEMA = (
    "doc_id long, piece long, token_start long, n_tokens long, "
    "sequence_id long, sequence_offset long, sequence_tokens long, capacity long"
)


def transformer_costs(
    lengths: Sequence[int], overhead: float = 64, attention_span: float = 65_536
) -> dict[int, float]:
    """Estimate the training cost, in tokens, of a sequence of each length.

    Padding costs as much as text. Each sequence adds a fixed ``overhead``, and ``attention_span``
    is the length at which attention doubles the per-token cost.
    """
    return {
        length: overhead + length * (1 + length / attention_span) for length in lengths
    }


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, costs: Mapping[int, float]
) -> DataFrame:
    """Run ``pack_sequences`` on each text's token count plus an end token, even for null texts."""
    counts_df = count_tokens(docs, tokenizer)
    return pack_sequences(counts_df.withColumn("n_tokens", col("n_tokens") + 1), costs)


def pack_sequences(
    lengths_df: DataFrame, costs: Mapping[int, float], shard_pieces: int = 8192
) -> DataFrame:
    """Assign every token in ``lengths_df`` (``doc_id``, ``n_tokens``) to a sequence.

    ``costs`` maps each allowed sequence length to its cost. Only documents that exceed the maximum
    length are split, into full-length pieces and a remainder. Pieces are hash-partitioned into
    shards of about ``shard_pieces``, which have similar size distributions and are packed
    independently. The plan does not depend on input order or partitioning.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its token range (``n_tokens`` from
    ``token_start``), and its ``sequence_offset`` in sequence ``sequence_id``, which has
    ``sequence_tokens`` of its ``capacity`` filled. Rows with a null or zero token count produce no
    pieces. Null and duplicate ids are packed like any other. Size ties are broken by ``doc_id``.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    non_empty_df = lengths_df.select(
        documents.doc_id(), col("n_tokens").cast("long")
    ).filter("n_tokens > 0")
    last_piece = f"(n_tokens - 1) div {max_length}"
    copy_counts = materialize(
        non_empty_df.groupBy("doc_id", "n_tokens").agg(count("*").alias("copies")),
        pieces=expr(f"zeroifnull(sum(copies * ({last_piece} + 1)))"),
    )
    num_shards = max(1, math.ceil(copy_counts.totals["pieces"] / shard_pieces))
    pieces_df = (
        _explode_copies(copy_counts.frame)
        .withColumn("piece", expr(f"explode(sequence(0, {last_piece}))"))
        .selectExpr(
            f"pmod(xxhash64(doc_id, n_tokens, copy, piece), {num_shards}) AS shard",
            "doc_id",
            "piece",
            f"piece * {max_length} AS token_start",
            f"least(n_tokens - piece * {max_length}, {max_length}) AS n_tokens",
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        sizes = shard["n_tokens"].to_numpy()
        bins, capacities = pack_bins_by_cost(sizes.tolist(), costs)
        bin_order = np.argsort(bins, kind="stable")
        shard, sizes, bins = shard.take(bin_order), sizes[bin_order], bins[bin_order]
        loads = np.bincount(bins, sizes).astype(np.int64)
        sequence_columns = {
            "sequence_id": bins * num_shards + shard["shard"].to_numpy(),
            "sequence_offset": offsets(sizes)[:-1] - offsets(loads)[bins],
            "sequence_tokens": loads[bins],
            "capacity": capacities[bins],
        }
        return pa.table(
            {name: shard[name] for name in shard.column_names[1:]} | sequence_columns
        )

    return pieces_df.groupBy("shard").applyInArrow(pack_shard, _PLAN_SCHEMA)


def pack_bins_by_cost(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``sizes``, sorted descending, and return each item's bin and each bin's capacity.

    An item that fits no open bin opens the cheapest bin that can hold it. Since many small bins can
    cost more than a few large ones, packing is repeated with each length as the minimum capacity.
    Each bin is then resized to the cheapest length for its load, and the cheapest plan is returned.
    """
    lengths = sorted(costs)
    cheapest_lengths = np.array(
        [min(lengths[i:], key=costs.get) for i in range(len(lengths))]
    )

    def build_plan(min_capacity: int) -> tuple[np.ndarray, np.ndarray]:
        new_bin_capacities = cheapest_lengths[
            np.searchsorted(lengths, np.maximum(sizes, min_capacity))
        ]
        bins = np.array(_pack_best_fit(sizes, new_bin_capacities.tolist()))
        return (
            bins,
            cheapest_lengths[np.searchsorted(lengths, np.bincount(bins, sizes))],
        )

    return min(
        map(build_plan, lengths), key=lambda plan: sum(map(costs.get, plan[1].tolist()))
    )


def _pack_best_fit(
    sizes: Sequence[int], new_bin_capacities: Sequence[int]
) -> list[int]:
    """Assign each item to the bin where it leaves the least free space, regardless of capacity."""
    open_bins: list[tuple[int, int]] = []
    bins, num_bins = [], 0
    for size, capacity in zip(sizes, new_bin_capacities):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
        bins.append(bin_id)
    return bins


def _explode_copies(counts_df: DataFrame) -> DataFrame:
    """Explode to one row per ``copy`` so that duplicates hash differently.

    Exploding in two steps keeps the intermediate arrays small.
    """
    last_copy = f"least(first_copy + {_COPIES_PER_ROW}, copies) - 1"
    return counts_df.withColumn(
        "first_copy", expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_ROW}))")
    ).withColumn("copy", expr(f"explode(sequence(first_copy, {last_copy}))"))
