"""The Jaccard join against comparing every pair."""

import random
import re

import pytest

from cellcover.llm import jaccard_join


def by_brute_force(rows, words, similar):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(words, len(found))
        sets[doc_id] = {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set()
    group = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in ids}


@pytest.mark.parametrize(("words", "similar", "block"), [(4, 85, 2000), (5, 80, 7)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, words, similar, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = random.Random(words)
    passage = [f"p{i}" for i in range(30)]
    texts = [None, "", " \t\n", "One two", "one TWO", "one two three", "ein\x85wort a b c"]
    for family in range(6):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(25):  # edits that leave similarities on both sides of the limit
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(99)}"
            texts.append(" ".join(copy + passage * (family % 2)))
    texts += texts[10:20]
    rows = list(enumerate(texts, start=3))
    rng.shuffle(rows)
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(documents, words, similar).collect()}
    assert found == by_brute_force(rows, words, similar)


def test_no_window_gathers_a_group(spark, monkeypatch):
    plans, stage = [], jaccard_join.stage

    def seen(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stage(df, name)

    monkeypatch.setattr(jaccard_join, "stage", seen)
    documents = spark.createDataFrame([(i, "the same words in all of them " * 3 + str(i % 3)) for i in range(9)], "doc_id long, text string")
    assert jaccard_join.similar_groups(documents).count() == 9
    assert plans and not any("Window" in p for p in plans)


def test_groups_that_are_almost_linked_send_on_sets_not_pairs(spark, monkeypatch):
    sent, stage = {}, jaccard_join.stage

    def seen(df, name):
        rows = stage(df, name)
        sent[name] = sent.get(name, 0) + rows.count()
        return rows

    monkeypatch.setattr(jaccard_join, "stage", seen)
    rows = []
    for group in range(2):  # 181 of 215 shingles in common: just too few
        base = [f"w{i}" for i in range(184)] + [f"g{group}w{i}" for i in range(16)]
        rows += [(group * 80 + i, " ".join([*base, f"end{group * 80 + i}"])) for i in range(80)]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 80 * 80 for i in range(160)}
    assert 0 < sent["open-sets"] <= 5 * 160  # there are 6,400 pairs


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_groups(empty).count() == 0
