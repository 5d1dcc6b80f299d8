"""Byte-pair encoding with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is compatible,
meaning that BPE would leave it unchanged. The merges therefore need not be replayed: at each
position the encoder takes the longest token matched by an Aho-Corasick automaton, and falls back
to shorter tokens, or backtracks, if it is incompatible with the previous one. Dead-end positions
are never revisited, so encoding time is linear in the word length.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from msgflow.llm.arrays import (
    lengths_to_offsets,
    pack,
    chunk_row_ranges,
    to_struct_array,
    unpack_strings,
)
from msgflow.llm.documents import expand_struct
from msgflow.llm.tasks import BATCH_BYTES, arrow_function, map_texts
from msgflow.llm.tokenizing import PieceEncoder, broadcast_tokenizer, get_pre_tokenizers

# An end-of-word symbol is represented by shifting its code point into a private-use plane.
_WORD_END = 0xF0000
_COMPATIBILITY_ENTRIES = 1 << 17
_NO_TOKEN = -1
_EMPTY_MODEL = {"type": "BPE", "vocab": {}, "merges": []}

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _byte_symbols() -> dict[str, int]:
    """Map the 256 characters of the byte-level alphabet to their byte values."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(n): b for n, b in enumerate(remapped, 256)
    }


class BacktrackingEncoder:
    """Encodes single words. Tokens are numbered by rank: symbols first, then in merge order."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS
        ):
            raise ValueError(
                f"the model must be BPE without {', '.join(_UNSUPPORTED_MODEL_OPTIONS)}"
            )
        suffix = model.get("end_of_word_suffix") or ""
        self._end_shift = _WORD_END if suffix else 0
        patterns = {symbol: symbol for symbol in _byte_symbols()}
        patterns |= {
            symbol + suffix: chr(ord(symbol) + self._end_shift)
            for symbol in list(patterns)
        }
        if not patterns.keys() <= model["vocab"].keys():
            raise ValueError("the vocabulary must have a symbol for every byte")
        ranks = {token: rank for rank, token in enumerate(patterns)}
        self._halves: list[tuple[int, int] | None] = [None] * len(ranks)
        self._merged: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # Skip unreachable merges, whose two tokens are never adjacent after earlier merges.
            if (
                left in ranks
                and right in ranks
                and self._stay_apart(ranks[left], ranks[right])
            ):
                patterns[left + right] = patterns[left] + patterns[right]
                ranks[left + right] = self._merged[ranks[left], ranks[right]] = len(
                    self._halves
                )
                self._halves.append((ranks[left], ranks[right]))

        self._ids = [model["vocab"][token] for token in patterns]
        self._lengths = [len(pattern) for pattern in patterns.values()]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, pattern in enumerate(patterns.values()):
            self._automaton.add_word(pattern, rank)
        self._automaton.make_automaton()
        self._shorter = [
            self._longest_proper_prefix(pattern) for pattern in patterns.values()
        ]
        # Compute compatibility lazily and cache it, since few of the possible pairs ever occur.
        self._compatible = lru_cache(_COMPATIBILITY_ENTRIES)(self._stay_apart)

    def _longest_proper_prefix(self, pattern: str) -> int:
        prefixes = (pattern[:end] for end in range(len(pattern) - 1, 0, -1))
        return next(
            (self._automaton.get(p) for p in prefixes if p in self._automaton),
            _NO_TOKEN,
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenation of two tokens as those same two tokens.

        Their merges are undone in reverse order. At no step may the two tokens at the boundary
        have a merge that would have been applied earlier. Ties go to the leftmost merge.
        """
        next_merge = len(self._halves)
        while self._merged.get((left, right), next_merge) >= next_merge:
            if self._halves[max(left, right)] is None:
                return True
            if left > right:
                next_merge, left = left, self._halves[left][1]
            else:
                next_merge = right + 1
                right = self._halves[right][0]
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word of byte symbols as token ids."""
        lengths = self._lengths
        prefix_tokens = self._shorter
        is_compatible = self._compatible
        word_length = len(word)
        longest_match = [_NO_TOKEN] * (word_length + 1)
        for last_pos, token in self._automaton.iter(
            word[:-1] + chr(ord(word[-1]) + self._end_shift)
        ):
            longest_match[last_pos + 1 - lengths[token]] = token

        tokens, dead_ends = [], set()
        pos, token = 0, longest_match[0]
        while pos < word_length:
            if token == _NO_TOKEN:
                dead_ends.add(pos)
                pos -= lengths[tokens[-1]]
                token = prefix_tokens[tokens.pop()]
                continue
            end = pos + lengths[token]
            if end not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = prefix_tokens[token]
        return [self._ids[token] for token in tokens]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> PieceEncoder:
    """Build an encoder that normalizes, pre-tokenizes and encodes text per the tokenizer JSON."""
    config = json.loads(definition)
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
    ):
        raise ValueError(
            f"added tokens must not be {', '.join(_UNSUPPORTED_ADDED_TOKEN_OPTIONS)}"
        )
    if "ByteLevel" not in (step["type"] for step in get_pre_tokenizers(config)):
        raise ValueError("the tokenizer must split texts into byte symbols")
    word_encoder = BacktrackingEncoder(config["model"])
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    added_pattern = (
        "|".join(map(re.escape, sorted(added_ids, key=len, reverse=True))) or "(?!)"
    )
    split_on_added_tokens = re.compile(f"({added_pattern})").split
    # The library is only used to normalize and pre-tokenize, so it does not need the vocabulary.
    tokenizer = Tokenizer.from_str(
        json.dumps(config | {"model": _EMPTY_MODEL, "added_tokens": []})
    )
    normalize = tokenizer.normalizer.normalize_str if config["normalizer"] else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode_piece(piece: str) -> list[int]:
        ids = []
        for part in split_on_added_tokens(piece):
            if part in added_ids:
                ids.append(added_ids[part])
            else:
                for word, _ in pre_tokenize(normalize(part)):
                    ids += word_encoder.encode(word)
        return ids

    return PieceEncoder(config, lambda pieces: map(encode_piece, pieces))


class OffsetTable:
    """Decoding table that stores all token bytes in one buffer, with a start offset per id."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        decoder_type = config["decoder"] and config["decoder"]["type"]
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(
                f"the decoder must be ByteLevel or absent, not {decoder_type}"
            )
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            added["id"]: added["content"] for added in config["added_tokens"]
        }
        # Without a decoder, tokens are emitted verbatim and separated by a space.
        symbols, self._separator = (
            (_byte_symbols(), b"") if decoder_type else ({}, b" ")
        )
        entries = [b""] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            is_byte_level = set(token) <= symbols.keys()
            token_bytes = (
                bytes(map(symbols.get, token)) if is_byte_level else token.encode()
            )
            entries[token_id] = self._separator + token_bytes
        self._entries = pa.array(entries, pa.binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        unknown_id = len(self._entries) - 1
        data, byte_offsets = unpack_strings(
            self._entries.take(np.minimum(ids.astype(np.uint32), unknown_id))
        )
        texts = pack(data, byte_offsets[offsets]).to_pylist()
        sep_length = len(self._separator)
        return pa.array(
            [text[sep_length:].decode(errors="replace") for text in texts], pa.string()
        )


@lru_cache(maxsize=1)
def _get_offset_table(definition: str) -> OffsetTable:
    return OffsetTable(definition)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode ``text`` into ``token_ids`` with a byte-level BPE in the ``tokenizers`` format.

    The ids match that library's output without special tokens, truncation or padding. A special
    token that appears literally in the text is encoded as its id. Null or empty text yields no ids.
    Rows are encoded independently with no shuffle. An existing ``token_ids`` column is replaced.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    ids = map_texts(lambda texts: text_encoder(definition.value)(texts), "array<int>")
    return docs.withColumn("token_ids", ids)


def decode(sequences: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``token_ids``, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """
    definition = broadcast_tokenizer(sequences.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _get_offset_table(definition.value)
        for batch in batches:
            offsets = lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            for start, end in chunk_row_ranges(offsets, BATCH_BYTES // 4):
                ids = batch[start:end].flatten().fill_null(_NO_TOKEN).to_numpy()
                yield table.decode(ids, offsets[start : end + 1] - offsets[start])

    ids = col("token_ids").cast("array<int>")
    return sequences.withColumn(
        "decoded", arrow_function(decode_batches, "string")(ids)
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through one Python worker."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = text_encoder(definition.value)(texts)
        decoded = _get_offset_table(definition.value).decode(
            ids.values.to_numpy(), ids.offsets
        )
        return to_struct_array(token_ids=ids, decoded=decoded)

    return expand_struct(
        docs, map_texts(encode_and_decode, "token_ids array<int>, decoded string")
    )
