"""Prepare a corpus for training: the stages of `STAGES`, one after another.

Each stage takes what its predecessor kept, reads and writes Parquet, and
returns the columns of documents; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcover.llm import jaccard_join, packing, repeated_spans, secrets, toxicity
from cellcover.llm.staging import read_table, stage
from cellcover.llm.token_ids import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic; without labels to learn from,
    all stay."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    weights = toxicity.train(docs, labels)
    if not toxicity.learnt(weights):
        return docs
    name = max(docs.columns, key=len) + "_toxicity"  # longer than any that is there
    return toxicity.score(docs, weights, name).where(F.col(name) < 0.5).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies;
    rows without an id stay. Texts that share an id are apart unless they are
    near copies."""
    groups = jaccard_join.grouped_texts(docs.where("doc_id is not null"))
    row = F.struct(F.col("doc_id").alias("_kept"), F.col("text_hash").alias("_text"))
    kept = groups.groupBy("root", F.when(F.col("root").isNull(), row).alias("_alone")).agg(F.min(row).alias("_first")).select("_first.*")
    same = (docs["doc_id"] == kept["_kept"]) & (F.xxhash64(docs["text"]) == kept["_text"])
    first = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("text"))
    found = docs.join(kept, same, "left_semi").withColumn("_row", first).where("_row = 1")
    return found.select(*docs.columns).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that another document already holds."""
    return repeated_spans.remove_repeated_spans(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials; every document stays."""
    return secrets.redact(docs, secrets.train(secrets.labelled_findings(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1,024 ids, with the documents in each."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)
    return packing.sequences(packing.pack(stage(pieces, "token-pieces")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
