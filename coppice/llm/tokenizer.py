"""Tokenizers that encode each distinct pre-token once.

A tokenizer first splits a text into pre-tokens (roughly words), and no token crosses a pre-token
boundary. Most pre-tokens in a corpus are duplicates, so encoding only the distinct ones produces
the same ids as the underlying library at a fraction of the cost.
"""

import os
import string
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from sentencepiece import SentencePieceProcessor

from coppice.llm.documents import WHITESPACE

_UNICODE_SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()]
_SHORT_LETTERS = [chr(code) for code in range(0x800) if chr(code).isalpha()]
_PROBE_TEXT = "It's  a Café,\nNo. 12:\tİ... Straße \n\n end  "
# The symbol that SentencePiece uses to represent a space.
_PIECE_SPACE = "▁"
# Appended to a serialised SentencePiece model, this protocol buffer overrides two of its settings:
# normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"


class Tokenizer(ABC):
    """A tokenizer that is loaded from a file once and serialised with the tasks that use it.

    Texts are encoded without truncation, padding or added special tokens. Special-token strings
    inside a text follow the underlying library's default behaviour.
    """

    vocabulary_size: int

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    def pretokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of ``texts`` and each text's offset into them."""
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, buffer = texts.buffers()
        text_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8
        )
        buffer = buffer.slice(text_offsets[0], text_offsets[-1] - text_offsets[0])
        data = np.frombuffer(buffer, np.uint8)
        text_offsets = text_offsets - text_offsets[0]

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._cuts(data)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), buffer
        )
        return pretokens, np.searchsorted(boundaries, text_offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and each text's offset into them."""
        pretokens, bounds = self.pretokens(texts)
        pretokens = pretokens.dictionary_encode()
        ids, id_offsets = array("I"), array("q", [0])
        for pretoken in pretokens.dictionary.to_numpy(zero_copy_only=False):
            ids.fromlist(self.ids(pretoken))
            id_offsets.append(len(ids))
        encoded = pa.LargeListArray.from_arrays(np.asarray(id_offsets), np.asarray(ids))
        encoded = encoded.take(pretokens.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[bounds]

    @abstractmethod
    def ids(self, pretoken: str) -> list[int]:
        """Return the token ids of a pre-token."""

    @abstractmethod
    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return byte offsets in the UTF-8 ``data`` that no token can span."""

    def _verify(self, path: str, expected_ids: list[int]) -> None:
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(f"{path} does not encode a text word by word")


def load_tokenizer(name: str) -> Tokenizer:
    """Load the SentencePiece ``.model`` or ``tokenizers`` JSON file at ``tokenizer_path(name)``."""
    path = tokenizer_path(name)
    return (
        _SentencePieceTokenizer(path)
        if path.endswith(".model")
        else _ByteLevelBpeTokenizer(path)
    )


def tokenizer_path(name: str) -> str:
    """Return a tokenizer file's path, resolving relative paths against ``TOKENIZER_DIR`` if set."""
    return str(Path(os.environ.get("TOKENIZER_DIR", "")) / name)


class _SentencePieceTokenizer(Tokenizer):
    """A SentencePiece model. Each full text is normalised, then split before each run of spaces."""

    def __init__(self, path: str) -> None:
        self._whole_texts = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self.vocabulary_size = model.vocab_size()
        pieces = model.id_to_piece(list(range(self.vocabulary_size)))
        if any(_PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")
        self._verify(path, model.encode(_PROBE_TEXT))

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        model_proto = self._whole_texts.serialized_model_proto()
        return SentencePieceProcessor(
            model_proto=model_proto + _PRESERVE_WHITESPACE_SPEC
        )

    def pretokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalised = pa.array(
            self._whole_texts.normalize(texts.to_pylist()), pa.large_string()
        )
        return super().pretokens(pc.replace_substring(normalised, _PIECE_SPACE, " "))

    def ids(self, pretoken: str) -> list[int]:
        return self._library.encode(pretoken)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1


class _ByteLevelBpeTokenizer(Tokenizer):
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.vocabulary_size = self._library.get_vocab_size()
        self._symbols = self._letter_symbols()
        self._letters = frozenset(map(chr, self._symbols)) - {" "}

        added_tokens = self._library.get_added_tokens_decoder().values()
        special_token_chars = "".join(token.content for token in added_tokens)
        self._is_space = _build_suffix_lookup(WHITESPACE)
        self._is_mark = _build_suffix_lookup(
            set(string.punctuation) - set(special_token_chars)
        )
        self._ends_space = _build_suffix_lookup(_UNICODE_SPACES)
        self._ends_letter = _build_suffix_lookup(self._letters)
        self._verify(path, self._encode(_PROBE_TEXT))

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, pretoken: str) -> list[int]:
        """Encode a pre-token, calling the model directly as a fast path for letter-only words."""
        word = pretoken.removeprefix(" ")
        if not word or not self._letters.issuperset(word):
            return self._encode(pretoken)
        return [
            token.id
            for token in self._library.model.tokenize(pretoken.translate(self._symbols))
        ]

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Split before whitespace, between a letter and punctuation, and after a single newline.

        Less common boundaries are handled by ``ids``.
        """
        positions = np.flatnonzero((self._is_space | self._is_mark)[data])
        last_byte, second_last_byte = (
            data.take(positions - lag, mode="clip").astype("u2") for lag in (1, 2)
        )
        prev_suffix = np.where(
            last_byte < 0x80, last_byte, second_last_byte << 8 | last_byte
        )
        is_space = self._is_space[data[positions]]
        positions = positions[
            np.where(
                is_space, ~self._ends_space[prev_suffix], self._ends_letter[prev_suffix]
            )
        ]
        line_starts = positions[data[positions] == ord("\n")] + 1
        return np.append(
            positions,
            line_starts[self._ends_letter[data.take(line_starts, mode="clip")]],
        )

    def _encode(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _letter_symbols(self) -> dict[int, str]:
        """Map each letter and a leading space to its normalised, pre-tokenized form."""

        def pretokenize(text: str) -> list[str]:
            normalizer = self._library.normalizer
            pre_tokenizer = self._library.pre_tokenizer
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        probes = {letter: pretokenize(f"a{letter}a") for letter in _SHORT_LETTERS}
        symbols = {
            ord(letter): pretokens[0][1:-1]
            for letter, pretokens in probes.items()
            if len(pretokens) == 1
        }
        return symbols | {ord(" "): pretokenize(" a")[0][:-1]}


def _build_suffix_lookup(characters: Iterable[str]) -> np.ndarray:
    """Build a boolean lookup table for ``characters``, indexed by their last two UTF-8 bytes."""
    table = np.zeros(2**16, bool)
    table[[int.from_bytes(character.encode()[-2:]) for character in characters]] = True
    return table
