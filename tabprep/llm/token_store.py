"""Binary storage for token ids, with each document compressed independently using a shared dictionary.

A short document thus compresses about as well as a long one and is read with a single seek. Directory layout:

    manifest.json   the dictionary's SHA-256, the token id dtype, the end-of-document token id and the totals
    dictionary      the zstandard dictionary, trained on serialized token id arrays
    shards/*.bin    ``MAGIC``, the dictionary's SHA-256, then one zstandard frame per document, by ascending doc_id
    index/          Parquet: doc_id, start (global token offset), n_tokens, shard, offset, n_bytes

Tasks write shards directly, under file names unique to each attempt. A shard becomes part of the store only through
the index, which Spark commits, so a lost executor leaves at worst an orphaned file.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.sql import alias_exprs
from tabprep.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    slice_by_size,
    slice_by_text_bytes,
)
from tabprep.llm.corpus import (
    select_documents_with_id,
    apply_text_udf,
    sample_texts,
    materialize_table,
)
from tabprep.llm.token_ids import Encoder
from tabprep.operators.lookup import Lookup
from tabprep.operators.ordered import with_running_sums
from tabprep.session import broadcast_model
from tabprep.sources import storage
from tabprep.sources.versions import current_version_folder, new_version

MAGIC = b"TOKZSTD1"

_INDEX_ENTRY_SCHEMA = "task int, part int, shard string, doc_id bigint, start bigint, n_tokens bigint, offset bigint, n_bytes bigint"
_ENCODE_BATCH_BYTES = 3 << 20
_DECODE_BATCH_TOKENS = 1 << 21

# zstandard cannot train on fewer samples; below this, the raw samples are used as the dictionary.
_MIN_DICTIONARY_SAMPLES = 32


@dataclass(frozen=True)
class StoreSettings:
    """Settings for writing a token store.

    The dictionary is trained on up to ``max_samples`` random documents, each truncated to ``sample_bytes``. These
    limits affect only the compression ratio. The writer rolls over to a new shard after reaching ``shard_bytes``.
    """

    end_id: int = 2
    level: int = 3
    dictionary_bytes: int = 110 << 10
    max_samples: int = 4_000
    sample_bytes: int = 4 << 10
    shard_bytes: int = 1 << 30
    seed: int = 42


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI, which leaves local paths unescaped and uses ``s3a``."""
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _serialize(
    encoder: Encoder, texts: pa.Array, end_id: int, id_type: str
) -> list[bytes]:
    flat_ids, offsets = encoder.encode(texts)
    ids = np.insert(flat_ids.astype(id_type), offsets[1:], end_id)
    return [
        ids[start:stop].tobytes()
        for start, stop in pairwise(offsets + np.arange(len(offsets)))
    ]


def _train_dictionary(
    documents: DataFrame, encoder: Broadcast, id_type: str, settings: StoreSettings
) -> bytes:
    def encode_samples(texts: pa.Array) -> pa.Array:
        serialized = _serialize(encoder.value, texts, settings.end_id, id_type)
        return pa.array(
            [ids[: settings.sample_bytes] for ids in serialized], pa.binary()
        )

    sampled_docs = sample_texts(documents, settings.max_samples, settings.seed)
    sample_table = sampled_docs.select(
        "doc_id", apply_text_udf(encode_samples, "binary").alias("ids")
    ).toArrow()
    samples = sample_table.sort_by("doc_id")["ids"].to_pylist()
    if (
        len(samples) < _MIN_DICTIONARY_SAMPLES
        or sum(map(len, samples)) <= settings.dictionary_bytes
    ):
        return (MAGIC + b"".join(samples))[: settings.dictionary_bytes]
    return zstandard.train_dictionary(
        settings.dictionary_bytes, samples, k=200, d=6, level=settings.level
    ).as_bytes()


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    encoder: Broadcast
    dictionary: bytes
    id_type: str
    settings: StoreSettings

    def _frames(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, int, int, bytes]]:
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        bytes_per_token = np.dtype(self.id_type).itemsize
        compressor = zstandard.ZstdCompressor(
            self.settings.level, dictionary, write_checksum=True, write_dict_id=False
        )
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"], _ENCODE_BATCH_BYTES):
                rows = batch[row_slice]
                serialized = _serialize(
                    self.encoder.value, rows["text"], self.settings.end_id, self.id_type
                )
                for task_id, doc_id, ids in zip(
                    rows["task"].to_pylist(), rows["doc_id"].to_pylist(), serialized
                ):
                    yield task_id, doc_id, len(
                        ids
                    ) // bytes_per_token, compressor.compress(ids)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one task's documents and yield their index entries, with ``start`` relative to the shard."""
        (file_system, folder), frames = _resolve_filesystem(self.folder), self._frames(
            batches
        )
        for part, first_frame in enumerate(frames):
            task_id, entries, start = first_frame[0], [], 0
            shard = f"{task_id:06d}-{part:03d}-{uuid.uuid4().hex[:12]}.bin"
            file_system.create_dir(folder)
            with file_system.open_output_stream(
                f"{folder}/{shard}", buffer_size=1 << 20
            ) as file:
                offset = file.write(MAGIC + hashlib.sha256(self.dictionary).digest())
                for _, doc_id, n_tokens, frame in chain([first_frame], frames):
                    entries.append((doc_id, start, n_tokens, offset, len(frame)))
                    start, offset = start + n_tokens, offset + file.write(frame)
                    if offset >= self.settings.shard_bytes:
                        break
            shard_columns = [
                pa.repeat(value, len(entries))
                for value in (np.int32(task_id), np.int32(part), shard)
            ]
            column_names = [
                "task",
                "part",
                "shard",
                "doc_id",
                "start",
                "n_tokens",
                "offset",
                "n_bytes",
            ]
            yield pa.record_batch(
                [*shard_columns, *np.array(entries, np.int64).T], column_names
            )


def write_token_store(
    documents: DataFrame,
    output: str,
    encoder: Encoder,
    settings: StoreSettings = StoreSettings(),
) -> TokenStore:
    """Tokenize each text in full, append the end-of-document token, and publish the ids as a new version of ``output``.

    The texts are range-partitioned by document id in a single shuffle. A null or empty text is stored as just the
    end-of-document token. Rows that share an id are all stored, ordered by text; rows with a null id are excluded.
    Empty input produces an empty store.
    """
    spark = documents.sparkSession
    documents = select_documents_with_id(documents)
    id_type = "<u2" if max(encoder.n_ids - 1, settings.end_id) < 2**16 else "<u4"
    encoder_bc = broadcast_model(spark, encoder)
    dictionary = _train_dictionary(documents, encoder_bc, id_type, settings)
    sorted_docs = documents.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )

    with new_version(spark, output) as folder, storage.working_folder(
        spark, "entries"
    ) as staging_folder:
        writer = _ShardWriter(
            storage.qualify_path(spark, f"{folder}/shards"),
            encoder_bc,
            dictionary,
            id_type,
            settings,
        )
        entries = sorted_docs.withColumn("task", F.spark_partition_id()).mapInArrow(
            writer.write, _INDEX_ENTRY_SCHEMA
        )
        entries = materialize_table(entries, f"{staging_folder}/entries")
        encoder_bc.destroy()
        shard_sizes = entries.groupBy("task", "part").agg(
            *alias_exprs(n_tokens="sum(n_tokens)")
        )
        shard_offsets = with_running_sums(
            shard_sizes, [], ["task", "part"], ids="n_tokens"
        ).select("task", "part", "ids_before")
        index = (
            Lookup(shard_offsets, ["task", "part"])
            .join_evenly(entries)
            .sortWithinPartitions("shard", "offset")
        )
        index = index.selectExpr(
            "doc_id",
            "ids_before + start AS start",
            "n_tokens",
            "shard",
            "offset",
            "n_bytes",
        )
        sum_exprs = {
            name: f"coalesce(sum({name}), 0)" for name in ("n_tokens", "n_bytes")
        }
        _, totals = storage.write_and_measure(
            index, f"{folder}/index", n_documents="count(1)", **sum_exprs
        )
        storage.write_bytes(spark, f"{folder}/dictionary", dictionary)
        digest = hashlib.sha256(dictionary).hexdigest()
        manifest = {
            "dictionary_sha256": digest,
            "id_type": id_type,
            "end_id": settings.end_id,
            **totals,
        }
        storage.write_json(spark, f"{folder}/manifest.json", manifest)
    return TokenStore(spark, output)


class TokenStore:
    """Reader for the current version of a store. Validates the dictionary against the manifest checksum on open."""

    def __init__(self, spark: SparkSession, output: str):
        self.folder = storage.qualify_path(spark, current_version_folder(spark, output))
        self.manifest = storage.read_json(spark, f"{self.folder}/manifest.json")
        self.dictionary = storage.read_bytes(spark, f"{self.folder}/dictionary")
        self.index = spark.read.parquet(f"{self.folder}/index")
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary of {self.folder} is not the one that the store was written with"
            )

    def read(self, entries: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the given ``index`` rows (default: all), reading only their frames.

        With ``packed``, ``ids`` is a binary column of little-endian unsigned 32-bit integers instead of an array.
        """
        to_column, column_type = (
            (binary_array, "binary") if packed else (list_array, "array<int>")
        )
        shards_path = f"{self.folder}/shards"
        dictionary = self.dictionary
        id_type = self.manifest["id_type"]
        header = MAGIC + hashlib.sha256(dictionary).digest()

        def read_compressed_frames(rows: pa.RecordBatch) -> Iterator[bytes]:
            file_system, folder = _resolve_filesystem(shards_path)
            for shard, shard_entries in groupby(
                rows.select(["shard", "offset", "n_bytes"]).to_pylist(),
                itemgetter("shard"),
            ):
                with file_system.open_input_file(f"{folder}/{shard}") as file:
                    if file.read_at(len(header), 0) != header:
                        raise ValueError(
                            f"{shard} was not written with this store's dictionary"
                        )
                    yield from (
                        file.read_at(entry["n_bytes"], entry["offset"])
                        for entry in shard_entries
                    )

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for batch in batches:
                for row_slice in slice_by_size(
                    batch["n_tokens"].to_numpy(), _DECODE_BATCH_TOKENS
                ):
                    rows = batch[row_slice]
                    arrays = [
                        np.frombuffer(decompressor.decompress(frame), id_type)
                        for frame in read_compressed_frames(rows)
                    ]
                    ids = to_column(
                        np.concatenate(arrays).astype("<i4"),
                        lengths_to_offsets(list(map(len, arrays))),
                    )
                    yield pa.record_batch(
                        {"doc_id": rows["doc_id"], "start": rows["start"], "ids": ids}
                    )

        selected_entries = (self.index if entries is None else entries).select(
            *self.index.columns
        )
        return selected_entries.mapInArrow(
            decode_batches, f"doc_id bigint, start bigint, ids {column_type}"
        )
