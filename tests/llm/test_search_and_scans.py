"""Vector search against brute force; secret and licence scans on labelled text."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcover.llm import licenses, nearest, secrets


def by_brute_force(rows, k):
    usable = {(i, tuple(v)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q, a in usable:
        if q % 20 == 0:
            scored = [(-float(np.dot(a, b)), i) for i, b in usable if i != q and len(a) == len(b)]
            out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


@pytest.mark.parametrize("block", [8192, 40])
def test_nearest_equal_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((5, 16))
    rows = [(i, [float(x) for x in (centres[i % 5] + rng.standard_normal(16)).round(3)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 380)] + [rows[20], rows[7]]
    rows += [(400, None), (420, []), (440, [0.0] * 16), (460, [None] * 16), (480, [math.nan] * 16), (500, [math.inf] * 16), (520, [1.0, 2.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    expected, found = by_brute_force(rows, 20), {}
    for r in nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), block=block).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    expected = {q: v for q, v in expected.items() if v}
    assert found.keys() == expected.keys()
    same = total = 0
    for q, best in expected.items():
        assert len(found[q]) == len(best)
        same, total = same + len({i for i, _ in found[q]} & {i for i, _ in best}), total + len(best)
    assert same / total > 0.99
    assert nearest.nearest(vectors.where("false"), vectors.where("false")).count() == 0


def test_stored_vectors_recall(spark, sf_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(sf_dir, "embeddings.parquet")).collect()]
    expected = by_brute_force(rows, 20)
    found = {(r.query_id, r.vec_id) for r in nearest.nearest_vectors(spark, sf_dir).collect()}
    assert sum((q, i) in found for q, best in expected.items() for i, _ in best) / sum(map(len, expected.values())) >= 0.99


def test_secrets_are_found_and_look_alikes_are_not(spark):
    # All credentials here are made up for the test.
    key, other = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "Zk3vQ9xT7LmP2sWb8RcY5dHf1GjN6aEu"
    rows = [
        (1, f'text token = "{key}" more token = "{key}"'), (2, f"api_key: {other}\nand text"), (3, f"see commit {key} of May"),
        (4, 'token = "your_token_here_123"'), (5, None), (6, ""), (7, "no secrets here " * 2000), (8, f"TOKEN = \"{key.upper()}\"!!"),
        (1, "the same id again"), (None, f'token = "{key}"')]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, value string")
    model = secrets.train(secrets.labelled_findings(spark))
    found = {(r.doc_id, r.value) for r in secrets.secrets(documents, model).collect()}
    assert found == {(1, key), (2, other), (8, key.upper()), (None, key)}
    clean = secrets.redact(documents, model)
    assert clean.columns == documents.columns and clean.count() == len(rows)
    texts = {r.text for r in clean.where("doc_id is not null").collect()}
    assert 'text token = "[secret]" more token = "[secret]"' in texts and rows[2][1] in texts and None in texts
    assert secrets.secrets(documents.where("false"), model).count() == 0
    held_out = secrets.with_features(secrets.labelled_findings(spark, 400).where(F.length("value") % 2 == 0))
    assert model.transform(held_out).where("prediction = label").count() / held_out.count() > 0.97


def test_short_plain_and_symbol_passwords_are_redacted_in_their_row(spark):
    # All credentials here are made up for the test.
    values = {
        'password = "{}"': "Summer2024!", "postgres://app:{}@db/prod": "s3cr3tPw", 'secret = "{}"': "kJhGfDsAqWeRtYuIoPzX",
        'password = "{}" ': "aB3$kd9!xQ2#mN7&pL5", "DB_PASSWORD={}\n": "tiger77"}
    rows = [(None, f"We set {k.format(v)} then") for k, v in values.items()]
    same = ["The password: please keep it safe.", "password = getPassword()", "password = ${DB_PASSWORD}", "The key: all is well.", 'key = "user_name"']
    documents = spark.createDataFrame(rows + [(1, t) for t in same], "doc_id long, text string")
    clean = secrets.redact(documents, secrets.train(secrets.labelled_findings(spark)))
    assert sorted(r.text for r in clean.collect()) == sorted([f"We set {k.format('[secret]')} then" for k in values] + same)


@pytest.mark.parametrize("length", [5, 230, 5000])
def test_secrets_of_any_length_are_redacted(spark, length):
    # All credentials here are made up for the test.
    value = ("aB3$kd9!xQ2#mN7&pL5" * 300)[:length]
    user = "service-account-" * 8
    rows = [(1, f'We set password = "{value}" then'), (2, f"see postgres://{user}:{value.replace('#', '-')}@db/prod now")]
    clean = secrets.redact(spark.createDataFrame(rows, "doc_id long, text string"), secrets.train(secrets.labelled_findings(spark)))
    assert sorted(r.text for r in clean.collect()) == ['We set password = "[secret]" then', f"see postgres://{user}:[secret]@db/prod now"]


def test_wrapped_licence_notices(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software."""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    rows = [(1, f"Some prose.\n\n{mit}\n\nmore"), (2, bsd), (3, f"/*\n{gpl}\n */\nint x;"), (4, "a heading\nSPDX-License-Identifier: MIT\nimport os\nimport sys")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.licences(documents, licenses.train(licenses.training_paragraphs(spark))).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(1, 2, "MIT"), (2, 0, "BSD"), (3, 1, "GPL"), (4, 1, "MIT")]
    assert next(r.text for r in found if r.doc_id == 1) == mit


def test_licence_families(spark):
    rows = [
        (1, "Some prose.\nReleased under the MIT License."), (2, "Licensed under the Apache License, Version 2.0.\nmore"),
        (3, "This work is licensed under the GNU General Public License, version 3."), (4, "Licensed under CC BY-NC 4.0."),
        (5, "She lost her driving license yesterday."), (6, None), (7, ""), (8, "nothing of the kind " * 3000), (9, "text\nAll rights reserved.")]
    documents = spark.createDataFrame([(*r, "x") for r in [*rows, rows[0]]], "doc_id long, text string, family string")
    model = licenses.train(licenses.training_paragraphs(spark))
    found = licenses.licences(documents, model).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [
        (1, "MIT"), (1, "MIT"), (2, "Apache-2.0"), (3, "GPL"), (4, "CC-BY-NC"), (5, "unknown"), (9, "all-rights-reserved")]
    assert {r.paragraph for r in found if r.doc_id == 1} == {1}
    assert licenses.licences(documents.where("false"), model).count() == 0


RELATIVES = {
    "GPL": "Licensed under the GNU General Public License, version 2.",
    "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
            "General Public License as published by the Free Software Foundation.",
    "AGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
            "General Public License as published by the Free Software Foundation, version 3.",
    "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "EPL": "This code is made available under the terms of the Eclipse Public License 2.0.",
    "CC-BY": "This text is licensed under CC BY 4.0.",
    "CC-BY-SA": "This text is licensed under CC BY-SA 4.0.",
    "CC-BY-ND": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
}


@pytest.mark.parametrize("left_out", [[], ["LGPL", "AGPL", "CC-BY-SA", "CC-BY-ND", "ISC"]])
def test_related_licences_are_told_apart_and_unlearnt_ones_are_unknown(spark, left_out):
    documents = spark.createDataFrame(list(RELATIVES.items()), "doc_id string, text string")
    model = licenses.train(licenses.training_paragraphs(spark).where(~F.col("family").isin(left_out)))
    found = {r.doc_id: r.family for r in licenses.licences(documents, model).collect()}
    assert found == {k: "unknown" if k in left_out else k for k in RELATIVES}
