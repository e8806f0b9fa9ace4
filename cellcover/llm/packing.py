"""Pack tokenised documents into as few fixed-length sequences as possible.

Minimum bin slack: for the longest piece left, a subset-sum search over the
available lengths finds the fullest combination that fits beside it, and the
combination is taken as often as its lengths last. The search sees only how
many pieces each length has, a table no larger than the sequence length, so
the driver plans any corpus in the same time and Spark places the pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcover.llm.staging import read_table, shuffle_width, stage
from cellcover.llm.token_ids import read_text, tokenizer_file, worker_encoder


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False,
) -> DataFrame:
    """Each document's ids, closed by `end_id` and cut only if over `capacity`.

    A document (doc_id, text; a null text is empty) of several pieces has the
    short one first. Returns doc_id, piece, start, length, ids_crc32 and, with
    `keep_ids`, the piece's ids as packed little-endian unsigned 32-bit ints,
    numbered within its task (block) and length (own), so that `pack` need not
    move them.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_text(tokenizer))
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block, seen = worker_encoder(definition.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                ids = encode(text) + end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    part = ids[4 * a : 4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), part if keep_ids else None, block, seen[b - a]))
                    seen[b - a] += 1
            columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * 8
            arrays = [pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()), strict=True)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "block", "own"]
            yield pa.RecordBatch.from_arrays(arrays[: 5 + 3 * keep_ids], names[: 5 + 3 * keep_ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary, block int, own long" * keep_ids
    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    ).mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths whose sum comes closest to `room`.

    Bit s of a set says that the sum s can be reached; among equal sums the
    longer lengths are used, which keeps short ones for later gaps.
    """
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << length * take & mask
            left, take = left - take, take * 2
        if sums >> room & 1:
            break
    total, used = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences use each."""
    left, plan = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        used = fullest({k: v for k, v in rest.items() if v}, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        copies = min(left[k] // n for k, n in used.items())
        plan.append((used, copies))
        for k, n in used.items():
            left[k] -= n * copies
            if not left[k]:
                del left[k]
    return plan


def slots(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length, the runs of its pieces (numbered from 0) that go to one
    combination: first number, uses per sequence, first sequence, offset."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for used, copies in plan:
        offset = 0
        for length in sorted(used, reverse=True):
            runs.setdefault(length, []).append((taken.get(length, 0), used[length], sequence, offset))
            taken[length] = taken.get(length, 0) + used[length] * copies
            offset += length * used[length]
        sequence += copies
    return {k: np.array(v, dtype=np.int64) for k, v in runs.items()}


def number_within_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 (column `nth`).

    A length that many documents share is numbered in blocks side by side;
    the blocks' sizes give each its first number. Pieces that were numbered
    within their block when they were made keep those numbers and stay put.
    """
    if {"block", "own"} <= set(pieces.columns):
        before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        sizes = pieces.groupBy("length", "block").agg(F.count("*").alias("_n"))
        first = stage(sizes.select("length", "block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")), "block-sizes")
        return pieces.join(first, ["length", "block"]).withColumn("nth", F.col("_first") + F.col("own")).drop("_first")
    blocks = shuffle_width(pieces.sparkSession)
    keys = ["length", "_block"]
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy(*keys).agg(F.count("*").alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", "piece", "ids_crc32"))
    return dealt.withColumn("_own", own).join(first, keys).withColumn(
        "nth", F.col("_first") + F.col("_own") - 1).drop("_block", "_own", "_first")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give each piece its sequence_id and its offset there, gapless from 0.

    `pieces` (doc_id, piece, length from 1 to `capacity`, ids_crc32 and any
    others) is read twice, so it should be a stored table. Equal pieces are
    packed one by one; no pieces give no sequences.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = slots(plan_sequences(counts, capacity))
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (np.asarray(batch.column(x)) for x in ("length", "nth"))
            sequence, offset = np.zeros(len(nth), np.int64), np.zeros(len(nth), np.int64)
            for x in np.unique(length):
                at = np.flatnonzero(length == x)
                runs = places[int(x)]
                first, uses, start, base = runs[np.searchsorted(runs[:, 0], nth[at], side="right") - 1].T
                sequence[at] = start + (nth[at] - first) // uses
                offset[at] = base + (nth[at] - first) % uses * x
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in names), pa.array(sequence), pa.array(offset)],
                [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return number_within_length(pieces).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed ids themselves: one row per sequence with its documents, its
    length in tokens and its ids (packed unsigned 32-bit ints)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id",
        F.transform("_parts", lambda x: x["doc_id"]).alias("doc_ids"),
        F.aggregate("_parts", F.lit(0).cast("long"), lambda n, x: n + x["length"]).alias("n_tokens"),
        F.aggregate("_parts", F.lit(b""), lambda ids, x: F.concat(ids, x["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies among sequences of 1,024 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return pack(stage(pieces, "token-pieces"))
