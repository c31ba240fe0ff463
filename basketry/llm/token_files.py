"""Token-id files that are read one document at a time.

A file holds one independent zstandard frame per document, then a skippable
frame with the documents' ids, then a seek table in the public seekable
format: per frame its compressed size, its decompressed size and a
checksum, followed by the number of frames and a magic number.  Any zstandard
tool can decompress the file; a reader that wants a few documents reads the
end of the file and then only their frames.

Files are written in ascending order of the document id, each by the task that
holds that range of ids, to names that no other attempt uses; the manifest lists only
files of tasks that succeeded.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.llm.frames import slices, text_values
from basketry.llm.token_ids import token_ids

#: Magic numbers of the format: a skippable frame with ids, one with a seek table, and the table's end.
_IDS, _TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY, _FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
_CHECKED = 0x80
_NO_ID = -(2**63)


def write_file(out: pa.NativeFile, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write ``(id, packed 32-bit token ids)`` pairs; returns the numbers of documents and tokens."""
    compressor = zstandard.ZstdCompressor(level=3)
    keys, table, tokens = [], [], 0
    for key, ids in documents:
        frame = compressor.compress(ids)
        out.write(frame)
        keys.append(_NO_ID if key is None else key)
        table.append(_ENTRY.pack(len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        tokens += len(ids) // 4
    packed = np.array(keys, "<i8").tobytes()
    out.write(struct.pack("<II", _IDS, len(packed)) + packed)
    table.append(_ENTRY.pack(len(packed) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
    body = b"".join(table) + _FOOTER.pack(len(table), _CHECKED, _SEEKABLE)
    out.write(struct.pack("<II", _TABLE, len(body)) + body)
    return len(keys), tokens


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        end = source.size()
        source.seek(end - _FOOTER.size)
        frames, flags, magic = _FOOTER.unpack(source.read(_FOOTER.size))
        if magic != _SEEKABLE or flags != _CHECKED:
            raise ValueError("no seek table at the end of the file")
        source.seek(end - _FOOTER.size - frames * _ENTRY.size)
        self.table = np.frombuffer(source.read(frames * _ENTRY.size), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.table[:, 0])))
        source.seek(int(self.starts[-2]) + 8)
        keys = np.frombuffer(source.read(int(self.table[-1, 0]) - 8), "<i8").tolist()
        self.ids = [None if key == _NO_ID else key for key in keys]
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.ids)

    def document(self, place: int) -> bytes:
        """Packed token ids of the document at ``place``; raises an error if they are damaged."""
        self.source.seek(int(self.starts[place]))
        packed, plain, checksum = self.table[place].tolist()
        ids = self.decompressor.decompress(self.source.read(packed), max_output_size=plain) if plain else b""
        if len(ids) != plain or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.ids[place]} is damaged")
        return ids


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, id_column: str = "doc_id", text: str = "text", end_id: int = 1
) -> None:
    """Tokenize every document, append ``end_id``, and write files in ascending order of a long id column.

    ``<folder>/manifest`` lists the files with their order, documents and
    tokens.  Null texts count as empty, null ids come first, and equal ids are
    ordered by the hash of their texts.  ``tokenizer`` defaults to the
    lower-casing file in TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = end_id.to_bytes(4, "little")
    schema = StructType.fromDDL("place int, path string, documents long, tokens long")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(path)
        store, base = _filesystem(folder)
        place = TaskContext.get().partitionId()
        name = f"tokens-{place:06d}-{uuid.uuid4().hex}.zst"

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for part in slices(batches):
                texts = [t.decode("utf-8", "replace") for t in text_values(part.column(1))]
                for key, ids in zip(part.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    yield key, ids + end

        store.create_dir(base, recursive=True)
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            counts = write_file(out, documents())
        yield pa.RecordBatch.from_pylist(
            [{"place": place, "path": f"{folder}/{name}", "documents": counts[0], "tokens": counts[1]}],
            pa.schema([("place", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]),
        )

    ordered = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
        .repartitionByRange("id", F.xxhash64("text"))
        .sortWithinPartitions("id", F.xxhash64("text"))
    )
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the files: ``doc_id``, ``start`` (tokens of those before it) and ``ids`` (packed)."""
    files = spark.read.parquet(f"{folder}/manifest").where("documents > 0").orderBy("place").collect()
    before = np.cumsum([0, *[file.tokens for file in files]]).tolist()
    starts = [(file.path, start) for file, start in zip(files, before, strict=False)]
    schema = StructType.fromDDL("doc_id long, start long, ids binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _filesystem(row["path"])
                with store.open_input_file(path) as source:
                    file, start = TokenFile(source), row["start"]
                    for first in range(0, len(file), 256):
                        ids = [file.document(i) for i in range(first, min(first + 256, len(file)))]
                        starts = np.cumsum([start, *[len(x) // 4 for x in ids]]).tolist()
                        start = starts.pop()
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(file.ids[first : first + len(ids)], pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                            names=schema.names,
                        )

    listed = spark.createDataFrame(starts, "path string, start long")
    return listed.repartition(max(1, len(starts))).mapInArrow(read, schema)
