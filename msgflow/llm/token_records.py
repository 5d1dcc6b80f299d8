"""Store tokenized documents as length-delimited binary records, indexed for shuffled reads.

A dataset is a directory of shards, whose names sort in document order, and a Parquet ``manifest``
that lists them. The manifest is written last, so a dataset without one is incomplete. All numbers
are little-endian.

``NAME.records`` contains one frame per document::

    uint64 length | uint32 masked CRC-32 of length | payload | uint32 masked CRC-32 of payload
    payload: int64 doc_id | uint8 has_id | uint8 bytes per token | tokens

``NAME.index`` contains three uint64 values per frame: its offset, its size, and the number of
preceding tokens in the shard. Executors access the directory through ``pyarrow.fs``.
"""

import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from msgflow.llm.arrays import to_list_array, lengths_to_offsets, chunk_row_ranges
from msgflow.llm.documents import IDENTITY_COLUMNS, build_identity_columns
from msgflow.llm.tasks import (
    BATCH_BYTES,
    Batches,
    rebatch_by_bytes,
    map_partitions,
    text_bytes,
)
from msgflow.llm.tokenizing import broadcast_tokenizer, library_encoder
from msgflow.sources.paths import SharedPath

SHARD_BYTES = 256 << 20

_LENGTH_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
_INDEX_ENTRY = struct.Struct("<3Q")

# Standard CRC masking constant. Masking keeps checksums reliable for data with embedded checksums.
_MASK_DELTA = 0xA282EAD8

_SHARD_SCHEMA = "shard string, n_records long, n_tokens long"
_LOCATION_SCHEMA = "shard string, offset long, size long, start long"
_RECORD_SCHEMA = "doc_id long, start long, token_ids array<int>, ids_crc32 long"


class CorruptRecordError(ValueError):
    """Raised when a frame fails checksum validation or an index does not match the manifest."""


class Record(NamedTuple):
    doc_id: int | None
    token_ids: np.ndarray


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM_STRUCT.pack(
        (((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF
    )


def serialize_record(record: Record) -> bytes:
    doc_id, token_ids = record
    payload = (
        _HEADER.pack(doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = _LENGTH_STRUCT.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def deserialize_record(data: bytes) -> Record:
    """Deserialize exactly one frame, raising :class:`CorruptRecordError` if it is invalid."""
    payload_offset = _LENGTH_STRUCT.size + _CHECKSUM_STRUCT.size
    payload = data[payload_offset : -_CHECKSUM_STRUCT.size]
    length = _LENGTH_STRUCT.pack(len(payload))
    if data[:payload_offset] != length + _masked_checksum(length):
        raise CorruptRecordError("a frame's length is damaged, or the frame is cut off")
    if data[-_CHECKSUM_STRUCT.size :] != _masked_checksum(payload):
        raise CorruptRecordError("a frame's payload is damaged")
    doc_id, has_id, bytes_per_token = _HEADER.unpack_from(payload)
    token_ids = np.frombuffer(payload, f"<u{bytes_per_token}", offset=_HEADER.size)
    return Record(doc_id if has_id else None, token_ids)


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_token_id``, and write by ascending ``doc_id``.

    Every row produces a record: null or empty text yields only the EOS token, duplicate rows are
    preserved, and null ids sort last. Other columns are ignored. Empty input produces a dataset
    with no shards. ``path`` must be a new or empty directory.

    Texts are range-partitioned by id in a single shuffle and tokenized by the task that writes
    them. Shards are renamed into place only when complete, and task retries are idempotent.
    """
    spark = docs.sparkSession
    target = SharedPath(spark, path)
    if target.children():
        raise FileExistsError(str(target))
    target.make_folder()
    target_uri = target.uri
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)
    token_dtype = _select_token_dtype(
        json.loads(tokenizer_broadcast.value), eos_token_id
    )

    def tokenize_batches(batches: Batches) -> Iterator[Record]:
        for batch in rebatch_by_bytes(batches):
            sequences = library_encoder(tokenizer_broadcast.value)(batch["text"])
            for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), sequences):
                yield Record(
                    doc_id,
                    np.append(token_ids.values.to_numpy(), eos_token_id).astype(
                        token_dtype
                    ),
                )

    def write_partition(batches: Batches) -> Batches:
        records = tokenize_batches(batches)
        for shard_index, first_record in enumerate(records):
            shard_name = f"{TaskContext.get().partitionId():08d}-{shard_index:05d}"
            yield _write_shard(
                target_uri, shard_name, chain([first_record], records), shard_bytes
            )

    texts = docs.select(
        col("doc_id").cast("long"),
        text_bytes().alias("text"),
        *build_identity_columns(),
    )
    sorted_texts = texts.repartitionByRange(*IDENTITY_COLUMNS).sortWithinPartitions(
        *IDENTITY_COLUMNS
    )
    map_partitions(sorted_texts, write_partition, _SHARD_SCHEMA).write.parquet(
        f"{target}/manifest"
    )


def _select_token_dtype(config: dict, eos_token_id: int) -> str:
    if not 0 <= eos_token_id < 2**31:
        raise ValueError(f"{eos_token_id} cannot be a token id")
    vocabulary = config["model"]["vocab"]
    token_ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else [len(vocabulary) - 1]
    )
    max_token_id = max(
        eos_token_id, *token_ids, *(token["id"] for token in config["added_tokens"])
    )
    return "<u2" if max_token_id < 2**16 else "<u4"


def _write_shard(
    address: str, shard_name: str, records: Iterable[Record], shard_bytes: int
) -> pa.RecordBatch:
    """Write records until the shard reaches ``shard_bytes``, and return its manifest row."""
    fs, base_path = FileSystem.from_uri(address)
    temp_path = f"{base_path}/_{uuid.uuid4().hex}"
    index = bytearray()
    num_records = num_bytes = num_tokens = 0
    with fs.open_output_stream(f"{temp_path}.records", buffer_size=BATCH_BYTES) as out:
        for record in records:
            frame = serialize_record(record)
            out.write(frame)
            index += _INDEX_ENTRY.pack(num_bytes, len(frame), num_tokens)
            num_records, num_bytes, num_tokens = (
                num_records + 1,
                num_bytes + len(frame),
                num_tokens + len(record.token_ids),
            )
            if num_bytes >= shard_bytes:
                break
    with fs.open_output_stream(f"{temp_path}.index") as out:
        out.write(index)
    for extension in ("records", "index"):
        fs.move(f"{temp_path}.{extension}", f"{base_path}/{shard_name}.{extension}")
    return pa.record_batch(
        {"shard": [shard_name], "n_records": [num_records], "n_tokens": [num_tokens]}
    )


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read and validate all records, returning ``doc_id``, ``start``, ``token_ids`` and ``ids_crc32``.

    ``start`` is the total token count of all preceding records. ``ids_crc32`` is the CRC-32 of the
    token ids as 32-bit integers, so it is independent of the stored dtype. If ``shuffle_seed`` is
    set, rows are returned in seeded random order; only index entries are shuffled, and each record
    is then fetched by offset.
    """
    source = SharedPath(spark, path)
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{source}/manifest")
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    # Repartition explicitly: each manifest row expands to a shard, so its size understates the work.
    shards = shards.withColumn("start", token_offset).repartition(
        max(shards.count(), 1)
    )
    read_locations = partial(_read_record_locations, source.uri)
    fetch_records = partial(_fetch_records, source.uri)
    if shuffle_seed is None:
        return map_partitions(
            shards,
            lambda batches: fetch_records(read_locations(batches)),
            _RECORD_SCHEMA,
        )
    shuffle_key = xxhash64(lit(shuffle_seed), "start")
    locations = map_partitions(shards, read_locations, _LOCATION_SCHEMA).orderBy(
        shuffle_key, "start"
    )
    return map_partitions(locations, fetch_records, _RECORD_SCHEMA)


def _read_record_locations(address: str, shards: Batches) -> Batches:
    fs, base_path = FileSystem.from_uri(address)
    for shard in chain.from_iterable(batch.to_pylist() for batch in shards):
        with fs.open_input_stream(f"{base_path}/{shard['shard']}.index") as index_file:
            index_bytes = index_file.read()
        if len(index_bytes) != shard["n_records"] * _INDEX_ENTRY.size:
            raise CorruptRecordError(
                f"the index of shard {shard['shard']} has the wrong size"
            )
        offsets, sizes, token_offsets = (
            np.frombuffer(index_bytes, "<i8").reshape(-1, 3).T
        )
        shard_names = pa.repeat(shard["shard"], len(offsets))
        yield pa.record_batch(
            {
                "shard": shard_names,
                "offset": offsets,
                "size": sizes,
                "start": token_offsets + shard["start"],
            }
        )


def _fetch_records(address: str, locations: Batches) -> Batches:
    fs, base_path = FileSystem.from_uri(address)
    for batch in locations:
        for start, end in chunk_row_ranges(
            lengths_to_offsets(batch["size"].to_numpy()), BATCH_BYTES
        ):
            chunk_locations = batch[start:end].to_pandas()
            records = [None] * len(chunk_locations)
            for shard_name, shard_locations in chunk_locations.sort_values(
                "offset"
            ).groupby("shard"):
                with fs.open_input_file(f"{base_path}/{shard_name}.records") as file:
                    for row_index, offset, size in shard_locations[
                        ["offset", "size"]
                    ].itertuples():
                        records[row_index] = deserialize_record(
                            file.read_at(size, offset)
                        )
            sequences = [record.token_ids.astype("<i4") for record in records]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        [record.doc_id for record in records], pa.int64()
                    ),
                    "start": batch["start"][start:end],
                    "token_ids": to_list_array(
                        np.hstack(sequences), lengths_to_offsets([*map(len, sequences)])
                    ),
                    "ids_crc32": pa.array(map(zlib.crc32, sequences), pa.int64()),
                }
            )
