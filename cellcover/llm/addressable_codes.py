"""Token-id files with random access to any token.

Directly addressable codes: an id is cut into 8-bit chunks and chunk k of
every id that has one lies in level k. A bitmap per level says which ids go on
to the next level, and a directory of bit counts turns a position in one level
into the position in the next, so a token is found without decoding others.

A token file is a table of segments. A segment holds whole documents in
ascending doc_id order: magic `DAC1`, the number of documents, tokens and
levels (unsigned 32-bit), the documents' ids (64-bit) and lengths (32-bit),
then for each level its size (32-bit), its chunks, its bitmap (lowest bit
first) and the set bits before every 64-byte stretch of the bitmap (32-bit).
All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcover.llm.staging import read_table, shuffle_width, stage
from cellcover.llm.token_ids import read_text, tokenizer_file, worker_encoder

MAGIC = b"DAC1"
STRETCH = 64
BITS = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


def write_segment(doc_ids: list[int], parts: list[bytes]) -> bytes:
    """The segment of these documents; each part is packed unsigned 32-bit ids."""
    ids = np.frombuffer(b"".join(parts), dtype="<u4")
    levels = []
    while len(ids) or not levels:
        goes_on = ids > 255
        bitmap = np.packbits(goes_on, bitorder="little")
        counts = np.add.reduceat(BITS[bitmap], np.arange(0, len(bitmap), STRETCH), dtype=np.uint32) if len(ids) else []
        before = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(ids) else np.zeros(0)
        levels += [struct.pack("<I", len(ids)), ids.astype(np.uint8).tobytes(), bitmap.tobytes(), before.astype("<u4").tobytes()]
        ids = ids[goes_on] >> 8
    head = MAGIC + struct.pack("<III", len(doc_ids), sum(map(len, parts)) // 4, len(levels) // 4)
    lengths = np.array([len(p) // 4 for p in parts], dtype="<u4")
    return b"".join([head, np.array(doc_ids, dtype="<i8").tobytes(), lengths.tobytes(), *levels])


class Segment:
    """Reads a segment without decoding it as a whole."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token segment")
        n_docs, self.n_tokens, n_levels = struct.unpack_from("<III", data, 4)
        self.doc_ids = np.frombuffer(data, "<i8", n_docs, 16)
        self.lengths = np.frombuffer(data, "<u4", n_docs, 16 + 8 * n_docs)
        at, self.levels = 16 + 12 * n_docs, []
        for _ in range(n_levels):
            (n,) = struct.unpack_from("<I", data, at)
            size = (n + 7) // 8
            stretches = (size + STRETCH - 1) // STRETCH
            self.levels.append((
                np.frombuffer(data, np.uint8, n, at + 4), np.frombuffer(data, np.uint8, size, at + 4 + n),
                np.frombuffer(data, "<u4", stretches, at + 4 + n + size)))
            at += 4 + n + size + 4 * stretches

    def token(self, i: int) -> int:
        """The id at position `i` of the segment."""
        value = 0
        for k, (chunks, bitmap, before) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * k
            if not bitmap[i // 8] >> i % 8 & 1:
                break
            stretch = i // 8 // STRETCH
            i = int(before[stretch]) + int(BITS[bitmap[stretch * STRETCH : i // 8]].sum()) + int(
                BITS[bitmap[i // 8] & ((1 << i % 8) - 1)])
        return value

    def tokens(self) -> np.ndarray:
        """All ids, as unsigned 32-bit ints."""
        ids, at = np.zeros(self.n_tokens, "<u4"), None
        for k, (chunks, bitmap, _) in enumerate(self.levels):
            values = chunks.astype("<u4") << np.uint32(8 * k)
            if at is None:
                ids[:], at = values, np.arange(self.n_tokens)
            else:
                ids[at] |= values
            at = at[np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)]
        return ids


def token_segments(
    documents: DataFrame, tokenizer: str, end_id: int = 0, segment_tokens: int = 1_000_000,
) -> DataFrame:
    """Encode every document, close it by `end_id` and write segments.

    Null texts are empty; repeated doc_ids stay side by side, ordered by text;
    rows without a doc_id cannot be addressed and are left out. Returns part
    (in doc_id order), first_token within the part, n_tokens and segment.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_text(tokenizer))
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = worker_encoder(definition.value), TaskContext.get().partitionId()
        doc_ids, parts, first, n = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "first_token": [first], "n_tokens": [n],
                "segment": pa.array([write_segment(doc_ids, parts)], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                doc_ids.append(doc_id)
                parts.append(encode(text) + end)
                n += len(parts[-1]) // 4
                if n >= segment_tokens:
                    yield segment()
                    doc_ids, parts, first, n = [], [], first + n, 0
        if parts:
            yield segment()

    rows = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(shuffle_width(spark), "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, "part int, first_token long, n_tokens long, segment binary")


def read_segments(segments: DataFrame) -> DataFrame:
    """Documents of stored segments: doc_id, start (tokens of all documents
    before it), n_tokens and ids_crc32.

    Only the parts' sizes pass through the driver, one row per partition.
    """
    sizes = {r["part"]: r["n"] for r in segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    order = sorted(sizes)
    before = dict(zip(order, np.cumsum([0, *(sizes[p] for p in order)]).tolist(), strict=False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, data in zip(*(batch.column(x).to_pylist() for x in ("part", "first_token", "segment")), strict=True):
                found = Segment(data)
                ids, ends = memoryview(found.tokens().tobytes()), np.cumsum(found.lengths, dtype=np.int64)
                starts = ends - found.lengths
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(found.doc_ids), "start": pa.array(starts + before[part] + first),
                    "n_tokens": pa.array(found.lengths.astype(np.int64)),
                    "ids_crc32": pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.int64())})

    return segments.select("part", "first_token", "segment").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids to token files and read back where each lies."""
    segments = token_segments(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return read_segments(stage(segments, "token-segments"))
