"""Stages of the corpus pipeline on small tables made for the tests."""

import random

import numpy as np

import corpus_pipeline
from cellcover.llm.token_ids import read_text, text_encoder, tokenizer_file


def texts(rng, n):
    return [" ".join(f"w{rng.randrange(9999)}" for _ in range(40)) for _ in range(n)]


def test_every_document_stays_when_no_toxicity_can_be_learnt(spark, tmp_path):
    documents = spark.createDataFrame(list(enumerate(texts(random.Random(1), 30))), "doc_id long, text string")
    labels = {"none": [], "foreign": [(i, i % 2) for i in range(100, 160)], "toxic": [(i, 1) for i in range(30)]}
    for name, rows in labels.items():
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, documents, f"{tmp_path}/{name}").count() == 30


def test_each_group_of_near_copies_keeps_one_row(spark):
    a, b, c = texts(random.Random(2), 3)
    rows = [(1, a), (2, a + " end"), (2, b), (2, c), (3, c), (3, c), (4, ""), (5, None), (None, a)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    assert sorted(map(str, found.collect())) == sorted(map(str, documents.where("text is null or text = '' or doc_id is null").union(
        spark.createDataFrame([(1, a), (2, b), (2, c)], documents.schema)).collect()))


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    rng = random.Random(3)  # made-up words stand for insults, and the password is made up too
    plain, passage = texts(rng, 202), " ".join(f"p{i}" for i in range(60))
    rows = [(i, t + (" you vexing grobnik" if i % 4 == 0 else "")) for i, t in enumerate(plain[:200])]
    rows += [(300, plain[1] + " end"), (301, plain.pop() + " " + passage), (302, plain.pop() + " " + passage), (303, 'password = "Summer2024!" in it'), (304, None), (305, "")]
    columns = "doc_id long, text string, toxicity string, length int"
    for name, kept in (("full", rows), ("empty", [])):
        spark.createDataFrame([(*r, "x", 1) for r in kept], columns).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    encode = text_encoder(read_text(tokenizer_file("byte_bpe_50k.json")))
    expected = [t for i, t in rows[:200] if i % 4] + [rows[201][1], rows[202][1][:-len(passage)], 'password = "[secret]" in it', "", ""]
    found = [x for r in packed for x in np.split(np.frombuffer(r.ids, "<u4"), np.flatnonzero(np.frombuffer(r.ids, "<u4") == 2) + 1) if len(x)]
    assert sorted(x.tobytes() for x in found) == sorted(encode(t) + b"\x02\0\0\0" for t in expected)
    assert all(r.n_tokens <= 1024 and 4 * r.n_tokens == len(r.ids) for r in packed)
    # Documents aren't cut, so the least is unknown; but no two sequences would fit into one.
    assert sum(sorted(r.n_tokens for r in packed)[:2]) > 1024
