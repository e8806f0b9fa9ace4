"""Repeated spans, toxicity and fingerprints on small texts made for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from cellcover.llm import repeated_spans, toxicity


def prose(rng, n):
    return " ".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randint(4, 14))) + "." for _ in range(n))


def sentences(text):
    edges = [0, *(m.end() for m in re.finditer(r"[.!?。！？]+\s+|\n\s*", text)), len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:], strict=False) if b > a]


def covered_by_brute_force(rows, min_words):
    """Sentences inside any shortest long-enough run that stood earlier."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        parts = sentences(text)
        words = [p.lower().split() for p in parts]
        runs = set()
        for i in range(len(parts)):
            for j in range(i + 1, len(parts) + 1):
                n = sum(map(len, words[i:j]))
                if n >= min_words and (n - len(words[j - 1]) < min_words or n - len(words[i]) < min_words):
                    runs.add((i, j))
        runs = {(i, j) for i, j in runs if sum(map(len, words[i : j - 1])) < min_words or sum(map(len, words[i + 1 : j])) < min_words}
        drop, own = set(), {}
        for i, j in sorted(runs):
            key = tuple(" ".join(w) for w in words[i:j])
            if key in seen or key in own:
                drop |= set(range(i, j))
            own[key] = True
        seen |= own
        out[doc_id] = "".join(p for i, p in enumerate(parts) if i not in drop)
    return out


def test_repeated_passages_stay_only_where_they_stand_first(spark):
    rng = random.Random(1)
    shared = [prose(rng, 6) for _ in range(4)]
    rows = [(i, prose(rng, 5) + "\n" + rng.choice(shared) + "\n" + prose(rng, rng.randrange(4))) for i in range(40)]
    rows += [(50, rows[3][1]), (51, "Short one."), (52, "again and again.\n" * 60), (53, "")]
    rng.shuffle(rows)
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(60, None, "x", 1), (None, shared[0], "x", 1)], "doc_id long, text string, span string, first int")
    found = repeated_spans.remove_repeated_spans(documents, min_words=20)
    assert found.columns == documents.columns
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts.pop(60) is None and texts.pop(None) == shared[0]
    assert texts == covered_by_brute_force(rows, 20)
    assert texts[50] == "" and texts[51] == "Short one."
    assert repeated_spans.remove_repeated_spans(documents.where("false")).count() == 0


def test_runs_of_words_are_moved_once(spark, monkeypatch):
    plans, write = [], repeated_spans.stage

    def stage(df, name):
        plans.append(df._jdf.queryExecution().toString())
        return write(df, name)

    monkeypatch.setattr(repeated_spans, "stage", stage)
    documents = spark.createDataFrame([(1, "a b c d e f"), (2, "x a b c d e f")], "doc_id long, text string")
    found = repeated_spans.remove_repeated_spans(documents, min_words=5)
    plans.append(found._jdf.queryExecution().toString())
    assert sum(plan.count("hashpartitioning(run") for plan in plans) == 1
    assert {r.doc_id: r.text for r in found.collect()} == {1: "a b c d e f", 2: "x "}


def test_passages_inside_sentences_are_cut_to_the_word(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows, expected = [], {}
    for i in range(0, 120, 2):
        n = 25 + i // 2
        passage = words(n // 2) + ". " + words(n - n // 2)
        before, after = words(rng.randint(1, 40)), words(rng.randint(1, 40))
        rows += [(i, f"{words(9)} {passage} {words(9)}."), (i + 1, f"{before} {passage.upper()} {after}.")]
        expected |= {i: rows[-2][1], i + 1: f"{before} {after}."}
    sign = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(n))
    passage, before, after = sign(30), sign(20), sign(20)
    rows += [(200, sign(9) + passage), (201, before + passage + after), (202, rows[0][1][:150])]
    expected |= {200: rows[-3][1], 201: before + after, 202: rows[0][1][:150] if len(rows[0][1][:150].split()) < 25 else ""}
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeated_spans.remove_repeated_spans(documents).collect()} == expected


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    rng = random.Random(6)
    passage, own, other = prose(rng, 8), prose(rng, 8), prose(rng, 8)
    documents = spark.createDataFrame([(1, passage), (2, f"{passage}\n{own}"), (2, f"{other}\n{own}"), (2, other)], "doc_id long, text string")
    found = sorted(r.text for r in repeated_spans.remove_repeated_spans(documents).collect())
    assert found == sorted([passage, own, f"{other}\n{own}", other])


def test_held_out_toxicity_is_ranked_and_found(spark):
    rng = random.Random(2)  # made-up words stand for insults
    rows = [(i, prose(rng, 4) + (" you vexing grobnik" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.train(documents.select("doc_id", "text"), documents.where("doc_id < 1000").select("doc_id", "toxic"))
    assert 0 < np.count_nonzero(weights) < 2000
    late = documents.where("doc_id >= 1000")
    found = toxicity.score(late, weights).toPandas()
    assert ((found.toxicity >= 0.5) == (found.toxic == 1)).mean() > 0.98
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "!!! ???")], "doc_id long, text string")
    assert all(0 <= r.toxicity < 0.5 for r in toxicity.score(odd, weights).collect())
    assert toxicity.score(odd.where("false"), weights).count() == 0
    none = toxicity.train(documents.select("doc_id", "text"), documents.where("false"))
    assert toxicity.score(odd, none).first().toxicity == 0.5


def test_stored_labels_that_are_held_out_are_predicted(spark, small_dir):
    found = toxicity.toxicity_scores(spark, os.path.join(os.path.dirname(small_dir), "sf0.1")).where("held_out").join(
        spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.1", "labels.parquet")), "doc_id").toPandas()
    rank, toxic = found.score.rank(), found.toxic == 1
    area = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.97 and (found.toxic[found.predicted == 1] == 1).mean() > 0.95
