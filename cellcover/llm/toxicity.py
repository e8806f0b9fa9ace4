"""Toxicity scores by a linear model over hashed words, pairs and skip-pairs.

FTRL-proximal logistic regression: every coordinate has its own learning rate,
and the L1 penalty keeps a coordinate at exactly 0 until it has earned a
weight. Few weights remain, which every executor can hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellcover.llm.shingles import mix
from cellcover.llm.staging import read_table

WORD = re.compile(r"[^\W_]+")
BITS = 20


def features(text: str) -> np.ndarray:
    """Distinct hashed features: words, neighbouring pairs, and pairs with one
    word between them."""
    found = WORD.findall(text.lower())
    words = np.fromiter((xxh64_intdigest(w) for w in found), np.uint64, len(found))
    salted = words * np.uint64(0x9E3779B97F4A7C15)
    pairs, skips = mix(salted[:-1] + words[1:]), mix((salted[:-2] + words[2:]) ^ np.uint64(1))
    return np.unique(np.concatenate([words, pairs, skips]) >> np.uint64(64 - BITS)).astype(np.int32)


def ftrl(rows: list[tuple[np.ndarray, int]], passes: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights of the features; the last is the intercept, free of the penalty."""
    z, n, w = (np.zeros((1 << BITS) + 1) for _ in range(3))
    penalty = np.full(len(z), l1)
    penalty[-1] = 0
    for _ in range(passes):
        for at, label in rows:
            g = 1 / (1 + np.exp(-np.clip(w[at].sum(), -35, 35))) - label
            root = np.sqrt(n[at])
            n[at] += g * g
            grown = np.sqrt(n[at])
            z[at] += g - (grown - root) / alpha * w[at]
            w[at] = -np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0) / ((beta + grown) / alpha + l2)
    return w


def train(
    documents: DataFrame, labels: DataFrame, per_class: int = 5000, passes: int = 5,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0,
) -> np.ndarray:
    """Fit the weights on labelled documents (doc_id, toxic 0 or 1).

    At most `per_class` documents of each label are taken, those whose ids
    hash lowest, so the rarer label weighs more than in the corpus. Learning is
    sequential, so one task sees the sample's features, in an order that
    doesn't depend on the partitions. Without labelled documents of both kinds
    nothing can be learnt: every text then scores their share (one half if
    there are none), and the weights aren't `learnt`.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").cast("int").alias("_toxic"))
    known = known.join(documents.select(F.col("doc_id").alias("_id")), "_id", "left_semi")
    lowest = [known.where(F.col("_toxic") == x).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for x in (0, 1)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch[0], batch[1], pa.array([features(t or "").tobytes() for t in batch[2].to_pylist()], pa.binary())],
                ["order", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows += [(np.append(np.frombuffer(f, np.int32), 1 << BITS), y) for y, f in zip(
                batch.column("label").to_pylist(), batch.column("features").to_pylist(), strict=True)]
        toxic = sum(y for _, y in rows)
        if 0 < toxic < len(rows):
            w = ftrl(rows, passes, alpha, beta, l1, l2)
        else:
            w = np.append(np.zeros(1 << BITS), np.log((toxic + 0.5) / (len(rows) - toxic + 0.5)))
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["at", "weight"])

    # The sample's ids are bounded by per_class, so they can go to every task.
    sample = documents.join(F.broadcast(lowest[0].union(lowest[1])), F.col("doc_id") == F.col("_id")).select(
        F.xxhash64("doc_id", "text").alias("order"), F.col("_toxic").alias("label"), "text")
    ready = sample.mapInArrow(read, "order long, label int, features binary").repartition(1).sortWithinPartitions("order")
    weights = np.zeros((1 << BITS) + 1)
    for row in ready.mapInArrow(fit, "at long, weight double").collect():
        weights[row["at"]] = row["weight"]
    return weights


def learnt(weights: np.ndarray) -> bool:
    """Whether the weights tell texts apart."""
    return bool(weights[:-1].any())


def score(documents: DataFrame, weights: np.ndarray, name: str = "toxicity") -> DataFrame:
    """The documents, all rows and columns, with toxicity from 0 to 1 last, in
    a column of that name.

    Null and empty texts get what the intercept says.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def toxicity(texts):
        w = shared.value
        sums = np.array([w[features(t)].sum(dtype=np.float64) if t else 0.0 for t in texts]) + w[-1]
        return texts.__class__(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return documents.select("*", toxicity("text").alias(name))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum: never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning only from labels that aren't held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return score(documents, train(documents, labels)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
