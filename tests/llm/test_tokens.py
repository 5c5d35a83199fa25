"""Test token counts and token records against direct encoding with the tokenizer libraries."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from coppice.llm import queries
from coppice.llm.defaults import COUNTING_TOKENIZER, RECORD_TOKENIZER
from coppice.llm.record_format import CorruptRecordError, from_frame, encode_record
from coppice.llm.token_counts import count_tokens
from coppice.llm.token_records import read_token_records, write_token_records
from coppice.llm.tokenizer import load_tokenizer, tokenizer_path
from tests.llm.support import (
    bag,
    make_corpus_df,
    id_order,
    edge_case_documents,
    sample_rows,
)

PIECE_TOKENIZER = "piece_bpe_32k.model"

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\u0085\u00a0\u1680\u2003\u2028\u3000'.,!<|>_-09",
    *"aZséßİΣςЖǅªאع漢😀²\u0301\u0338\u030c\u1100\u1161\U0001e4d0\u0378",
    *("  ", " ", "\n\n", "'s", "'ll", "'T", "word", "Word", "J"),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<s>",
        "</s>",
        "<unk>",
        "▁",
        "\x00",
    ),
]


def reference_encode(name, texts):
    if name == PIECE_TOKENIZER:
        return SentencePieceProcessor(tokenizer_path(name)).encode(
            [text or "" for text in texts]
        )
    hf_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_fuzz_texts(count):
    rng = random.Random(12)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, RECORD_TOKENIZER, PIECE_TOKENIZER]
)
def test_pretokenized_encoding_matches_reference(name):
    tokenizer = load_tokenizer(name)
    codepoint_texts = [
        f"a{chr(code)}. {chr(code) * 2}\n{chr(code)}" for code in range(0x900)
    ]
    for texts in (make_fuzz_texts(20_000), codepoint_texts, [""], ["", "\n", ""]):
        ids, offsets = tokenizer.encode(pa.array(["skipped", *texts]).slice(1))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_encode(name, texts)


def test_rejects_tokenizer_whose_tokens_cross_word_boundaries(tmp_path):
    whole_text_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0}, unk_token="?")
    )
    whole_text_tokenizer.save(f"{tmp_path}/whole.json")
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(f"{tmp_path}/whole.json")


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("max_common", [0, 30])
def test_token_counts_are_independent_of_broadcast_limit(spark, max_common):
    rows = [*enumerate(make_fuzz_texts(500)), *edge_case_documents()]
    tokenizer = load_tokenizer(COUNTING_TOKENIZER)
    expected = reference_encode(COUNTING_TOKENIZER, (text for _, text in rows))
    assert bag(count_tokens(make_corpus_df(spark, rows), tokenizer, max_common)) == bag(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, expected)
    )


def test_records_round_trip_in_sorted_or_shuffled_order(spark, tmp_path):
    rows = [*enumerate(make_fuzz_texts(300)), *edge_case_documents()]
    tokenizer = load_tokenizer(RECORD_TOKENIZER)
    write_token_records(
        make_corpus_df(spark, rows), tokenizer, f"{tmp_path}/my records", end_id=70_000
    )
    ordered, shuffled, shuffled_again = (
        read_token_records(spark, f"{tmp_path}/my records", seed).collect()
        for seed in (None, 1, 1)
    )

    expected = reference_encode(RECORD_TOKENIZER, (text for _, text in rows))
    assert bag(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in ordered
    ) == bag((doc_id, *ids, 70_000) for (doc_id, _), ids in zip(rows, expected))
    assert [row.doc_id for row in ordered] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    assert [row.start for row in ordered] == [
        0,
        *accumulate(row.n_tokens for row in ordered[:-1]),
    ]
    assert (
        shuffled
        == shuffled_again
        != ordered
        == sorted(shuffled, key=lambda row: row.start)
    )


def test_encoded_record_matches_documented_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return (
            (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        ).to_bytes(4, "little")

    length = bytes([14] + [0] * 7)
    payload = bytes([5] + [0] * 7 + [1, 2, 3, 1, 1, 0])
    record = encode_record(5, np.array([259, 1], "<u2"))
    assert record == length + masked_crc(length) + payload + masked_crc(payload)


def test_detects_truncated_or_corrupted_record():
    # The corruption is simulated for this test.
    record = encode_record(5, np.arange(9, dtype="<u2"))
    for i in range(len(record)):
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                from_frame(corrupted)


def test_raises_on_missing_records_overwrite_and_truncated_shard(spark, tmp_path):
    docs_df = make_corpus_df(spark, [(1, "text")])
    tokenizer = load_tokenizer(RECORD_TOKENIZER)
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, str(tmp_path))
    write_token_records(docs_df, tokenizer, str(tmp_path), end_id=1)
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, tokenizer, str(tmp_path), end_id=1)
    (shard,) = tmp_path.glob("*.records")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="not as long as it says"):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_counts_or_records(spark, tmp_path):
    tokenizer = load_tokenizer(RECORD_TOKENIZER)
    assert count_tokens(make_corpus_df(spark, []), tokenizer).collect() == []
    assert (
        write_token_records(
            make_corpus_df(spark, []), tokenizer, str(tmp_path), 1
        ).collect()
        == []
    )
    assert read_token_records(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PIECE_TOKENIZER])
def test_sample_corpus_token_counts_match_reference(spark, sample_dir, name):
    doc_ids, texts = zip(*sample_rows(sample_dir, "documents", "doc_id", "text"))
    assert bag(queries.token_counts(spark, sample_dir, tokenizer=name)) == bag(
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in zip(doc_ids, texts, reference_encode(name, texts))
    )


@pytest.mark.usefixtures("either_size")
def test_sample_corpus_token_records_match_reference(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    sequences = [
        np.array([*ids, 1], "<u4") for ids in reference_encode(RECORD_TOKENIZER, texts)
    ]
    sizes = list(map(len, sequences))
    assert bag(queries.token_records(spark, sample_dir)) == bag(
        zip(doc_ids, accumulate(sizes, initial=0), sizes, map(zlib.crc32, sequences))
    )
