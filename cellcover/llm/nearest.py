"""Nearest vectors by inner product, through one-bit codes.

Vectors are rotated by one random matrix and keep the sign of each coordinate.
From the packed signs and two numbers per vector, its length and how well the
signs follow it, the inner product with a query is estimated together with a
bound on the error. Only vectors whose upper bound reaches the k-th best lower
bound are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcover.llm.staging import read_table, stage

#: Width of the error bound, in standard deviations of the estimate.
WIDTH = 3.0


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """The same random orthogonal matrix wherever it is asked for."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return np.asarray(flat, dtype=np.float64).reshape(-1, dims)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length, and the cosine between each vector and its signs."""
    turned = vectors @ rotation(vectors.shape[1])
    norm = np.linalg.norm(vectors, axis=1)
    return np.packbits(turned > 0, axis=1), norm, np.abs(turned).sum(axis=1) / (norm * np.sqrt(vectors.shape[1]))


def bounds(queries: np.ndarray, codes: np.ndarray, norm: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all inner products, a row for each query."""
    dims = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(dims)).astype(np.float32)
    estimate = turned @ signs.T * (norm / (cosine * np.sqrt(dims))).astype(np.float32)
    spread = norm * np.sqrt(np.maximum(1 - cosine**2, 0) / max(dims - 1, 1)) / cosine
    error = (WIDTH * np.linalg.norm(queries, axis=1)[:, None] * spread + 1e-5 * np.abs(estimate)).astype(np.float32)
    return estimate - error, estimate + error


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and v, without vectors that are null, empty, zero or hold a null
    or non-finite component."""
    whole = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(
        "vec_id is not null and v is not null").where(whole)


def index(vectors: DataFrame, k: int) -> DataFrame:
    """Every distinct usable vector with its code and its k + 1 smallest
    vec_ids. Copies tie at every query, so more ids are never needed."""
    nth = F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))
    one = usable(vectors).withColumn("_nth", nth).where(F.col("_nth") <= k + 1).groupBy("v").agg(
        F.array_sort(F.collect_set("vec_id")).alias("ids"))

    def add_codes(batches):
        for batch in batches:
            lengths = np.asarray(batch.column("v").value_lengths())
            codes, norms, cosines = [None] * len(lengths), np.zeros(len(lengths)), np.zeros(len(lengths))
            for dims in np.unique(lengths):
                at = np.flatnonzero(lengths == dims)
                found, norms[at], cosines[at] = encode(matrix(batch.column("v").take(pa.array(at)), int(dims)))
                for i, code in zip(at, found, strict=True):
                    codes[i] = code.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("v"), batch.column("ids"), pa.array(lengths, pa.int32()), pa.array(codes, pa.binary()), pa.array(norms), pa.array(cosines)],
                ["v", "ids", "dims", "code", "norm", "cosine"])

    return one.mapInArrow(add_codes, "v array<double>, ids array<long>, dims int, code binary, norm double, cosine double")


def search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k + 1 best vectors of one block for each query of another."""
    out = {"query": [], "score": [], "ids": []}
    if queries.num_rows and vectors.num_rows:
        dims = queries.column("dims")[0].as_py()
        q, v = matrix(queries.column("v"), dims), matrix(vectors.column("v"), dims)
        codes = np.frombuffer(b"".join(vectors.column("code").to_pylist()), np.uint8).reshape(len(v), -1)
        norm, cosine = (np.asarray(vectors.column(c)) for c in ("norm", "cosine"))
        ids, names = vectors.column("ids").to_pylist(), queries.column("query").to_pylist()
        least, k = np.array([x[0] for x in ids]), min(k + 1, len(v))
        for start in range(0, len(q), 256):
            low, high = bounds(q[start : start + 256], codes, norm, cosine)
            reach = np.partition(low, len(v) - k, axis=1)[:, len(v) - k]
            for i, (upper, limit) in enumerate(zip(high, reach, strict=True), start):
                near = np.flatnonzero(upper >= limit)
                score = (v[near] * q[i]).sum(axis=1)
                for j in np.lexsort((least[near], -score))[:k]:
                    out["query"].append(names[i])
                    out["score"].append(score[j])
                    out["ids"].append(ids[near[j]])
    return pa.table([pa.array(out["query"], pa.int64()), pa.array(out["score"], pa.float64()), pa.array(out["ids"], pa.list_(pa.int64()))], list(out))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = 8192) -> DataFrame:
    """Each query's k nearest of `vectors`, without those of its own vec_id.

    Both tables have vec_id and embedding. Blocks of queries meet blocks of
    vectors, so a task holds two blocks however many rows there are. Vectors
    are compared with those of the same number of dimensions. Queries that share
    a vector are searched once. An id with several different vectors is queried
    once for each.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller id.
    """
    stored = stage(index(vectors, k), "vector-index")
    asked = usable(queries).select("vec_id", "v", F.xxhash64("v").alias("query"))
    wanted = stage(asked.select("query", "v", F.size("v").alias("dims")).distinct(), "vector-queries")
    n_blocks, n_query_blocks = (max(1, -(-x.count() // block)) for x in (stored, wanted))
    theirs = stored.withColumn("_b", F.pmod(F.xxhash64("v"), F.lit(n_blocks)).cast("int")).withColumn(
        "_q", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))))
    ours = wanted.withColumn("_q", F.pmod("query", F.lit(n_query_blocks)).cast("int")).withColumn(
        "_b", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    keys = ("dims", "_b", "_q")
    found = ours.groupBy(*keys).cogroup(theirs.groupBy(*keys)).applyInArrow(
        lambda a, b: search(a, b, k), "query long, score double, ids array<long>")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("vec_id", F.explode("ids")).withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= k + 1)
    best = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("_nth", "vec_id", "score"))).alias("_best"))
    others = F.slice(F.filter("_best", lambda x: x.vec_id != F.col("query_id")), 1, k)
    near = asked.select(F.col("vec_id").alias("query_id"), "query").distinct().join(best, "query")
    return near.select("query_id", F.posexplode(others).alias("_at", "_near")).select(
        "query_id", (F.col("_at") + 1).alias("rank"), "_near.vec_id", "_near.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, by its id."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
