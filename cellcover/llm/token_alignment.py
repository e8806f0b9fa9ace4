"""How the tokens of two tokenizers cover the same text.

Both token lists of a text are laid along its bytes. An as-of merge, keyed by
document, finds for each token the one of the other side that covers its start;
both directions together give every overlap. Where a token of each side ends at
the same byte, a group of tokens ends that stand for the same bytes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcover.llm.piece_bpe import SPACE, PieceModel, read_model
from cellcover.llm.staging import read_table, stage
from cellcover.llm.token_ids import read_text, text_encoder, tokenizer_file

#: Bytes of text that are aligned at once, so that a worker's memory is bounded.
AT_ONCE = 500_000
SCHEMA = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, times: int>>"


class Aligner:
    """Aligns a byte-level BPE (side a) with a sentencepiece model (side b)."""

    def __init__(self, definition: str, model: bytes):
        vocabulary = json.loads(definition)["model"]["vocab"]
        self.encode_a: Callable[[str], bytes] = text_encoder(definition, remember=250_000)
        self.pieces = PieceModel(model, remember=250_000)
        self.bytes_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes_a[list(vocabulary.values())] = list(map(len, vocabulary))  # a character for each byte
        self.bytes_b = np.array(list(map(len, self.pieces.bytes_of)))
        # A token as it is written within a group, and as the last of its side.
        self.written = [f"{i}{x}" for ends, n in ((",|", len(self.bytes_a)), (",;", len(self.bytes_b))) for i in range(n) for x in ends]

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], list[str], pa.Array]:
        """For each text the numbers of tokens and groups, the groups and the links."""
        ids_a, ids_b = [], []
        for text in texts:
            # The second tokenizer would turn U+2581 into a space.
            a, b = (self.encode_a(" " + text), self.pieces.encode(text)) if text and SPACE not in text else (b"", b"")
            ids_a.append(np.frombuffer(a, "<u4"))
            ids_b.append(np.frombuffer(b, "<u4"))
        documents = np.arange(len(texts))
        n_a, n_b = (np.array(list(map(len, x)), np.int64) for x in (ids_a, ids_b))
        of_a, of_b = np.repeat(documents, n_a), np.repeat(documents, n_b)
        a, b = (np.concatenate(x).astype(np.int64) for x in (ids_a, ids_b))
        end_a, end_b = np.cumsum(self.bytes_a[a]), np.cumsum(self.bytes_b[b])
        start_a, start_b = end_a - self.bytes_a[a], end_b - self.bytes_b[b]

        side_a = pd.DataFrame({"at": start_a, "document": of_a, "a": np.arange(len(a))})
        side_b = pd.DataFrame({"at": start_b, "document": of_b, "b": np.arange(len(b))})
        into_b = pd.merge_asof(side_a, side_b, on="at", by="document")
        into_a = pd.merge_asof(side_b, side_a, on="at", by="document")
        new = start_a[into_a["a"]] < start_b[into_a["b"]]  # equal starts are in both
        i = np.concatenate([into_b["a"], into_a["a"][new]]).astype(np.int64)
        j = np.concatenate([into_b["b"], into_a["b"][new]]).astype(np.int64)

        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        together = end_a[i] == end_b[j]
        last_a[i[together]] = last_b[j[together]] = True
        first_a, first_b = (np.append(0, np.flatnonzero(x) + 1) for x in (last_a, last_b))
        written = np.zeros(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + first_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        written[np.arange(len(b)) + first_a[np.cumsum(last_b) - last_b + 1]] = 2 * (len(self.bytes_a) + b) + last_b
        edges = np.append(0, np.cumsum(n_a + n_b))
        groups = ["".join(map(self.written.__getitem__, written[x:y].tolist()))[:-1] for x, y in zip(edges[:-1], edges[1:], strict=True)]

        every = len(self.bytes_a) * len(self.bytes_b)
        pairs, times = np.unique(of_a[i] * every + a[i] * len(self.bytes_b) + b[j], return_counts=True)
        values = [pa.array(x.astype(np.int32)) for x in (pairs % every // len(self.bytes_b), pairs % len(self.bytes_b), times)]
        offsets = pa.array(np.searchsorted(pairs // every, np.arange(len(texts) + 1)).astype(np.int32))
        links = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, ["a", "b", "times"]))
        return [n_a, n_b, np.bincount(of_a[last_a], minlength=len(texts))], groups, links


@lru_cache(maxsize=1)
def worker_aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per Python worker, kept between its tasks."""
    return Aligner(definition, model)


def align(documents: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Tokens of each text by a byte-level BPE (its file `tokenizer`; side a) and
    a sentencepiece model (its file `model`; side b), aligned.

    A space stands before each text, as the second puts it there. Returns row (a
    number for each row), doc_id, n_a, n_b, n_groups, groups (`a1,a2|b1;a3|b2`:
    the ids of each group) and links (the pairs of ids that overlap, and how
    often). Null and empty texts have no tokens; nor do texts that hold U+2581,
    which the second turns into spaces. Other columns are ignored.
    """
    files = documents.sparkSession.sparkContext.broadcast((read_text(tokenizer), read_model(model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(*files.value)
        for batch in batches:
            start, size = 0, 0
            for end, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), start=1):
                size += length
                if size >= AT_ONCE or end == batch.num_rows:
                    part = batch.slice(start, end - start)
                    numbers, groups, links = aligner.align(part["text"].to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [part["row"], part["doc_id"], *(pa.array(x, pa.int64()) for x in numbers), pa.array(groups, pa.string()), links],
                        ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
                    start, size = end, 0

    return documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
    ).mapInArrow(run, SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """a, b, documents (how many hold the pair linked) and best (whether no
    other b is linked with a in more)."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    pairs = stage(pairs, "linked-pairs")
    most = pairs.groupBy("a").agg(F.max("documents").alias("_most"))
    return pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("_most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace the links of a stored table of `align` by n_links, n_best (links
    whose pair is the best of its a) and count_sum (the pairs' documents)."""
    links = aligned.select("row", F.inline("links")).join(stage(link_counts(aligned), "link-counts"), ["a", "b"])
    sums = links.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])


def aligned_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of both tokenizers align in every document."""
    aligned = align(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), model or tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = stage(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return with_link_counts(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
