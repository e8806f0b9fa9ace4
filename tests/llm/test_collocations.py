"""Phrases against counting every run of words."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellcover.llm import collocations


def by_brute_force(rows, limit, least, covered):
    words, runs = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, 5):
                runs[lang].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, times in runs.items():
        kept = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in kept.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        scored = []
        for p, a in kept.items():
            if 100 * inside[p] < covered * a:
                score, _, l, r = min((2000000 * a // (times[p[:k]] + times[p[k:]]), k, times[p[:k]], times[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:limit])]
    return sorted(out)


@pytest.mark.parametrize("limit", [5, 60, 2000])
def test_phrases_equal_those_of_all_runs(spark, monkeypatch, limit):
    monkeypatch.setattr(collocations, "AT_ONCE", 3000)
    rng = random.Random(limit)
    fixed = [[f"f{rng.randrange(40)}" for _ in range(rng.randint(2, 6))] for _ in range(60)]  # phrases that return
    rows = [("en", None), (None, ""), ("en", "..,;"), ("de", "\x00 \x1c é\x85x 　 Straße STRASSE " * 40)]
    for _ in range(300):
        text = []
        for _ in range(rng.randrange(1, 60)):
            text += rng.choice(fixed) if rng.random() < 0.5 else [f"W{int(rng.expovariate(0.1))}"]
            text[-1] += rng.choice(["", "", "", ".", ",\t", "\n", "!"])
        rows.append((rng.choice(["en", "en", "de", None]), " ".join(text)))
    rows += rows[10:30]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string")
    found = collocations.collocations(documents, limit=limit, least=5)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, limit, 5, 80)


def test_counts_past_64_bits_give_exact_scores(spark):
    a, parts = 3 * 10**13 + 1, 7 * 10**13
    row = spark.createDataFrame([(a, parts)], "a long, b long").select(collocations.ratio("a", F.col("b"))).first()
    assert row[0] == 2000000 * a // parts


@pytest.mark.parametrize("size", [2, 3, 4])
def test_words_are_added_up_in_bounded_parts(size):
    found = [list(x) for x in collocations.parts(list(range(95)), 10, size)]
    assert max(map(len, found)) == 10 + size - 1
    runs = [tuple(x[i : i + size]) for x in found for i in range(len(x) - size + 1)]
    assert sorted(runs) == [tuple(range(i, i + size)) for i in range(95 - size + 1)]


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
