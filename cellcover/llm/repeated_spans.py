"""Remove passages that other documents already hold.

A passage counts from `min_words` consecutive words on, wherever in a sentence
it starts or ends. Its copies share the least hash among the shorter runs of
words inside it, so those alone are joined over all documents. Only where one
is shared, every run of `min_words` words is looked up, and a word goes if a
run that covers it stands earlier: in a document with a smaller id, or before
in the same one. Each passage so keeps its first copy, and is cut to the word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellcover.llm.shingles import mix
from cellcover.llm.staging import read_table, stage

#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese: no spaces between words.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
#: In those scripts each character counts as a word.
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
BASE = 0x9E3779B97F4A7C15


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word; letter case doesn't matter."""
    text = text.lower()
    words = WORD.findall(text) if not text.isascii() and HAS_UNSPACED.search(text) else text.split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` consecutive words."""
    n = len(words)
    if n < length:
        return np.zeros(0, np.uint64)
    power = np.cumprod(np.full(n, BASE, np.uint64))
    back = np.cumprod(np.full(n - length + 1, pow(BASE, -1, 2**64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power, dtype=np.uint64)])
    return mix((total[length:] - total[:-length]) * back)


def anchors(words: np.ndarray, min_words: int) -> np.ndarray:
    """For each run of `min_words` words, the least hash of the runs of half
    the length inside it."""
    part = (min_words + 1) // 2
    least, width, wanted = runs(words, part), 1, min_words - part + 1
    if len(least) < wanted:
        return least[:0]
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def document_anchors(documents: DataFrame, min_words: int) -> DataFrame:
    """doc_id and anchor: the distinct anchors of each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [np.unique(anchors(word_hashes(t), min_words)).view(np.int64) for t in part["text"].to_pylist()]
                owner = np.repeat(np.arange(len(found)), list(map(len, found)))
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(owner)), pa.array(np.concatenate(found))], ["doc_id", "anchor"])

    return documents.mapInArrow(read, "doc_id long, anchor long")


def shared_runs(documents: DataFrame, min_words: int) -> DataFrame:
    """doc_id, text_hash, run and at (its first word): the distinct runs of
    `min_words` words whose anchor is among the document's `shared` ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                part, found, places = batch.slice(i, 100), [], []
                for text, shared in zip(part["text"].to_pylist(), part["shared"], strict=True):
                    words = word_hashes(text)
                    at = np.flatnonzero(np.isin(anchors(words, min_words).view(np.int64), shared.values.to_numpy()))
                    run, first = np.unique(runs(words, min_words)[at], return_index=True)
                    found.append(run.view(np.int64))
                    places.append(at[first].astype(np.int32))
                owner = np.repeat(np.arange(len(found)), list(map(len, found)))
                yield pa.RecordBatch.from_arrays(
                    [*(part[c].take(pa.array(owner)) for c in ("doc_id", "text_hash")), pa.array(np.concatenate(found)), pa.array(np.concatenate(places))],
                    ["doc_id", "text_hash", "run", "at"])

    return documents.withColumn("text_hash", F.xxhash64("text")).mapInArrow(read, "doc_id long, text_hash long, run long, at int")


def without(text: str, copied: np.ndarray | None, min_words: int) -> str:
    """The text without the runs that start at the copied words, and without
    those that it repeats itself."""
    run = runs(word_hashes(text), min_words)
    again = np.ones(len(run), bool)
    again[np.unique(run, return_index=True)[1]] = False
    if copied is not None:
        again[copied] = True
    if not again.any():
        return text
    depth = np.zeros(len(run) + min_words, np.int64)
    depth[:len(run)] += again
    depth[min_words:] -= again
    keep = np.cumsum(depth)[:-1] == 0
    edges = [0, *[m.start() for m in WORD.finditer(text)][1:], len(text)]
    return "".join(text[a:b] for a, b, k in zip(edges[:-1], edges[1:], keep, strict=True) if k)


def remove_repeated_spans(documents: DataFrame, min_words: int = 25) -> DataFrame:
    """The documents, all rows and columns, with repeated passages cut out.

    Null and empty texts stay as they are; so do texts of rows without a
    doc_id. Rows that repeat a doc_id are one document, whose repeats of
    itself go only within a row.
    """
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    anchor = stage(document_anchors(texts, min_words), "anchors")
    met = anchor.groupBy("anchor").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last")
    shared = stage(anchor.join(met.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared")), "shared-anchors")
    # Runs are many: they are moved once, and only the copied ones are written.
    first = F.min("doc_id").over(Window.partitionBy("run"))
    found = shared_runs(texts.join(shared, "doc_id"), min_words).withColumn("_first", first)
    copied = stage(found.where("doc_id > _first").groupBy(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text")).agg(F.collect_set("at").alias("_copied")), "copied-runs")

    @F.pandas_udf("string")
    def cut(text: pd.Series, copied: pd.Series) -> pd.Series:
        return pd.Series([t and without(t, c, min_words) for t, c in zip(text, copied, strict=True)], dtype=object)

    joined = documents.join(copied, (documents["doc_id"] == copied["_doc"]) & (F.xxhash64(documents["text"]) == copied["_text"]), "left")
    text = F.when(documents["doc_id"].isNull(), documents["text"]).otherwise(cut(documents["text"], copied["_copied"]))
    return joined.select(*[text.alias("text") if c == "text" else documents[c] for c in documents.columns])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each passage kept only where it stands first."""
    return remove_repeated_spans(read_table(spark, folder, "documents"))
