"""Shared encoder utilities for loading tokenizer files and caching encoded text pieces."""

import json
import os
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from msgflow.llm.arrays import (
    WHITE_SPACE,
    build_byte_mask,
    to_list_array,
    pack,
    hash_strings,
    translate_bytes,
    unpack_strings,
)

MAX_TOKENIZER_BYTES = 64 << 20

_MAX_CACHED_PIECES = 1 << 20
_MAX_CACHE_BYTES = 24 << 20
_MAX_CACHED_PIECE_BYTES = 48

# UTF-8 lead bytes of whitespace and separator characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

# Split pattern used by tokenizers that keep words, digits and punctuation and drop whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that process the text on each side of a whitespace character independently.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` JSON file so executors do not need a local copy."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class _BinaryArrayBuilder:
    """An append-only binary array with fixed capacity. Row 0 is reserved for the empty value."""

    def __init__(self) -> None:
        self.rows = 1
        self._data = np.empty(_MAX_CACHE_BYTES, np.uint8)
        self._offsets = np.zeros(_MAX_CACHED_PIECES + 1, np.int32)

    def has_room_for(self, strings: pa.Array) -> bool:
        required_bytes = self._offsets[self.rows] + strings.nbytes
        return (
            self.rows + len(strings) <= _MAX_CACHED_PIECES
            and required_bytes <= _MAX_CACHE_BYTES
        )

    def extend(self, strings: pa.Array) -> None:
        (data, offsets), used_bytes = unpack_strings(strings), self._offsets[self.rows]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.rows : self.rows + len(offsets)] = used_bytes + offsets
        self.rows += len(strings)

    def take(self, indices: np.ndarray) -> pa.Array:
        return pack(self._data, self._offsets[: self.rows + 1]).take(indices)


class PieceEncoder:
    """Encodes texts as lists of token ids, using a function that encodes individual text pieces.

    A piece starts at the last whitespace character before a word. Byte-level and word-level
    tokenizers never cross that boundary, and most pieces recur, so pieces are deduplicated per
    batch and stored in a bounded cache. For other tokenizers, each text is a single piece.
    """

    def __init__(
        self, config: dict, encode: Callable[[list[str]], Iterable[Sequence[int]]]
    ):
        self._encode = encode
        # Maps each hash slot to the cache row holding the first piece with that hash and its token ids.
        self._rows = np.zeros(4 * _MAX_CACHED_PIECES, np.int32)
        self._pieces = _BinaryArrayBuilder()
        self._ids = _BinaryArrayBuilder()
        added_lead_bytes = b"".join(
            token["content"].encode()[:1] for token in config["added_tokens"]
        )
        self._opens_word = ~build_byte_mask(
            _WHITESPACE_LEAD_BYTES + added_lead_bytes
        ) & _splits_before_words(config)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = translate_bytes(data[:-1], WHITE_SPACE) & translate_bytes(
            data[1:], self._opens_word
        )
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        piece_offsets = is_boundary.nonzero()[0]
        pieces = pack(data, piece_offsets).dictionary_encode()
        id_bytes, id_offsets = unpack_strings(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return to_list_array(
            id_bytes.view(np.int32),
            id_offsets[np.searchsorted(piece_offsets, offsets)] // 4,
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as packed int32 bytes, encoding only cache misses."""
        slots = (hash_strings(distinct_pieces) % len(self._rows)).astype(np.int64)
        cache_rows = self._rows[slots]
        is_miss = pc.not_equal(self._pieces.take(cache_rows), distinct_pieces).to_numpy(
            zero_copy_only=False
        )
        uncached = distinct_pieces.filter(is_miss)
        flat_ids, offsets = [], [0]
        for token_ids in self._encode(
            uncached.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ):
            flat_ids += token_ids
            offsets.append(len(flat_ids))
        encoded = pack(
            np.array(flat_ids, np.int32).view(np.uint8), 4 * np.array(offsets)
        )

        is_cacheable = (cache_rows[is_miss] == 0) & (
            np.diff(unpack_strings(uncached)[1]) <= _MAX_CACHED_PIECE_BYTES
        )
        cache_updates = (self._pieces, uncached.filter(is_cacheable)), (
            self._ids,
            encoded.filter(is_cacheable),
        )
        if all(builder.has_room_for(strings) for builder, strings in cache_updates):
            self._rows[slots[is_miss][is_cacheable]] = self._ids.rows + np.arange(
                is_cacheable.sum()
            )
            for builder, strings in cache_updates:
                builder.extend(strings)
        return pc.replace_with_mask(self._ids.take(cache_rows), is_miss, encoded)


def _splits_before_words(config: dict) -> bool:
    if any(
        token[flag] for token in config["added_tokens"] for flag in ("lstrip", "rstrip")
    ):
        return False
    if any(
        char.isspace() for token in config["added_tokens"] for char in token["content"]
    ):
        return False
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    match get_pre_tokenizers(config):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return pattern == _WORD_SPLIT_PATTERN and all(
                step in _LOCAL_NORMALIZERS for step in normalizers
            )
    return False


def get_pre_tokenizers(config: dict) -> list[dict]:
    """Return the pre-tokenizer steps that split text into words."""
    return _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> PieceEncoder:
    """Build an encoder backed by ``tokenizers``, without special tokens, truncation or padding."""
    # Disable tokenizer parallelism by default, since each Spark task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> Iterable[list[int]]:
        for start in range(0, len(pieces), 1024):
            batch = pieces[start : start + 1024]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    return PieceEncoder(json.loads(definition), encode)
