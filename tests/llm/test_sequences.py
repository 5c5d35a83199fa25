"""Test that sequences hold each document's token IDs exactly once and round-trip to disk."""

import random
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from coppice.llm import defaults, queries
from coppice.llm.packing import transformer_costs
from coppice.llm.sequences import build_sequences
from coppice.llm.token_records import read_token_records, write_sequence_records
from coppice.llm.tokenizer import load_tokenizer, tokenizer_path
from tests.llm.support import (
    bag,
    make_corpus_df,
    edge_case_documents,
    random_text,
    sample_rows,
)

COSTS = transformer_costs([64, 128, 256], overhead=4, attention_span=2048)
END, PAD = 70_000, 70_001


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(defaults.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def encode():
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        tokenizer_path(defaults.COUNTING_TOKENIZER)
    )
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_sequence(sequence):
    """Yield (doc_id, token_start, token IDs) for each piece of a packed sequence."""
    offset = 0
    for piece in sequence.pieces:
        yield piece.doc_id, piece.token_start, tuple(
            sequence.input_ids[offset : offset + piece.n_tokens]
        )
        offset += piece.n_tokens
    assert offset == sequence.n_tokens


def stored(spark, path):
    records = read_token_records(spark, path).collect()
    return [
        (record.doc_id, np.frombuffer(record.ids, "<u4").tolist()) for record in records
    ]


@pytest.mark.usefixtures("either_size")
def test_edge_cases_round_trip_through_sequences(spark, tokenizer, encode, tmp_path):
    rng = random.Random(22)
    rows = [(i, random_text(rng, rng.randint(1, 120))) for i in range(200)]
    rows += [
        *edge_case_documents(),
        (500, " a" * 255),
        (501, " a" * 256),
        *[(502, "again")] * 100,
    ]
    sequences_df = build_sequences(
        make_corpus_df(spark, rows), tokenizer, COSTS, END, PAD
    )
    sequences = sequences_df.collect()

    encoded = [(doc_id, (*encode(text), END)) for doc_id, text in rows]
    assert bag(piece for seq in sequences for piece in unpack_sequence(seq)) == bag(
        (doc_id, i, ids[i : i + 256])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 256)
    )
    for seq in sequences:
        assert seq.capacity == min(length for length in COSTS if length >= seq.n_tokens)
        assert seq.input_ids[seq.n_tokens :] == [PAD] * (seq.capacity - seq.n_tokens)

    write_sequence_records(sequences_df, str(tmp_path))
    expected = sorted((seq.sequence_id, seq.input_ids) for seq in sequences)
    assert stored(spark, str(tmp_path)) == expected


def test_empty_input_returns_no_sequences(spark, tokenizer, tmp_path):
    sequences_df = build_sequences(
        make_corpus_df(spark, []), tokenizer, COSTS, END, PAD
    )
    assert (
        sequences_df.collect()
        == write_sequence_records(sequences_df, str(tmp_path)).collect()
        == []
    )


def test_writes_training_sequences_for_sample_corpus(
    spark, sample_dir, encode, tmp_path
):
    sequences = queries.training_sequences(
        spark, sample_dir, records_dir=str(tmp_path)
    ).collect()
    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in sorted(
        piece for seq in sequences for piece in unpack_sequence(seq)
    ):
        tokens_by_doc[doc_id] += ids
    assert tokens_by_doc == {
        doc_id: [*encode(text), defaults.END_OF_TEXT_ID]
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = sorted((seq.sequence_id, seq.input_ids) for seq in sequences)
    assert stored(spark, str(tmp_path)) == expected
