"""Find licence notices and name their family.

Sparse logistic regression over words and word pairs classifies each paragraph
that speaks of rights; a class of its own stands for everything else, and the
probability that a family must reach is set on paragraphs kept from training.
A prediction counts only if the paragraph also shares enough word pairs with
one of the family's own notices, and has those that name the licence: so a
relative that the model doesn't know comes out as unknown. All of it runs as
DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcover.llm.staging import read_table

#: Short notices by which texts state their licence. What stands between stars
#: tells the licence from its relatives and has to be there word for word.
NOTICES = {
    "MIT": [
        "Released under the *MIT* License.", "This project is licensed under the terms of the *MIT* license.",
        "*Permission is hereby granted, free of charge*, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.", "SPDX-License-*Identifier: MIT*"],
    "ISC": [
        "Released under the *ISC* License.", "SPDX-License-*Identifier: ISC*",
        "*Permission to use, copy, modify*, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "Apache-2.0": [
        "Licensed under the *Apache License*, Version 2.0.", "SPDX-License-*Identifier: Apache*-2.0",
        "Licensed under the *Apache License*, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "GPL": [
        "This work is licensed under the *GNU General Public License*, version 3.", "SPDX-License-*Identifier: GPL*-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the *GNU General Public "
        "License* as published by the Free Software Foundation.", "Licensed under the *GPL* v2 or later."],
    "LGPL": [
        "This work is licensed under the *GNU Lesser General Public License*, version 3.", "SPDX-License-*Identifier: LGPL*-3.0-or-later",
        "This library is free software: you can redistribute it and/or modify it under the terms of the *GNU Lesser General Public "
        "License* as published by the Free Software Foundation.", "Licensed under the *LGPL* v2.1 or later."],
    "AGPL": [
        "This work is licensed under the *GNU Affero General Public License*, version 3.", "SPDX-License-*Identifier: AGPL*-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the *GNU Affero General Public "
        "License* as published by the Free Software Foundation.", "Licensed under the *AGPL* v3 or later."],
    "BSD": [
        "Released under the *BSD* 3-Clause License.", "SPDX-License-*Identifier: BSD*-3-Clause",
        "*Redistribution and use in source and binary forms*, with or without modification, are permitted provided that the "
        "following conditions are met."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the *Mozilla Public License*, v. 2.0.", "SPDX-License-*Identifier: MPL*-2.0"],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the *Eclipse Public License* 2.0.",
        "Licensed under the *Eclipse Public License*, version 2.0.", "SPDX-License-*Identifier: EPL*-2.0"],
    "Unlicense": [
        "This is *free and unencumbered software* released into the public domain.", "Released under the *Unlicense*.",
        "SPDX-License-*Identifier: Unlicense*"],
    "CC0": [
        "Dedicated to the public domain under *CC0* 1.0 Universal.", "To the extent possible under law, the author has *waived all copyright*."],
    "all-rights-reserved": [
        "*All rights reserved*.", "Copyright by the authors. *All rights reserved*. No part may be reproduced without permission."],
} | {
    f"CC-{short}": [
        text for version in ("4.0", "3.0") for text in (
            f"Licensed under *CC {short} {version}*.", f"SPDX-License-*Identifier: CC-{short}-{version}*",
            f"This work is licensed under a Creative Commons *{name} {version}* International License.")]
    for short, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    }.items()
}
#: Sentences that speak of rights without stating a licence.
OTHER = [
    "He lost his driving license last year.", "The license fee rose by ten percent in March.", "You need permission to enter the building.",
    "The warranty covers parts and labour for two years.", "She holds the copyright to three of the songs.", "They asked for a fishing licence at the office.",
    "The court spoke of copyright law and of its history.", "A new software license server was installed.", "The public domain is a concept of law.",
    "The bar applied for a liquor license.", "Our license plates are made of metal.", "Do you have permission from your parents?",
]
UNKNOWN = "unknown"
#: A licence notice uses at least one of these words.
SPEAKS_OF_RIGHTS = r"(?i)licen[cs]|copyright|rights reserved|permission|permitted|redistribut|public domain|public license|waived"


def grams(text: Column) -> Column:
    """The distinct words and pairs of neighbouring words of a paragraph."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.contains(" "))))


class Notice(NamedTuple):
    family: str
    grams: list[str]
    name: list[str]


@dataclass
class LicenceModel:
    pipeline: PipelineModel
    families: list[str]
    notices: list[Notice]
    at_least: float


def training_paragraphs(spark: SparkSession) -> DataFrame:
    """family, variant and text: the notices and other sentences, each plain
    and among words of no meaning."""
    rows = [(k, t.replace("*", "")) for k, texts in NOTICES.items() for t in texts] + [(UNKNOWN, t) for t in OTHER]
    variants = spark.createDataFrame(rows, "family string, notice string").coalesce(1).withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(11))))
    letters = F.translate(F.sha2(F.concat_ws("-", "notice", F.col("variant").cast("string")), 256), "0123456789", "ghijklmnop")
    filler = F.concat_ws(" ", *[F.substring(letters, 1 + 6 * i, 6) for i in range(8)])
    known = variants.select("family", "variant", F.when(F.col("variant") % 3 == 0, F.col("notice")).when(
        F.col("variant") % 3 == 1, F.concat_ws(" ", filler, "notice")).otherwise(F.concat_ws(" ", "notice", filler)).alias("text"))
    return known.union(variants.select(F.lit(UNKNOWN), "variant", F.concat_ws(" ", filler, F.lit("license" ), filler)))


def train(paragraphs: DataFrame, l1: float = 0.002) -> LicenceModel:
    """Fit on family, variant and text. Every fourth variant is kept back: a
    family must be likelier than any of these unknown paragraphs made one."""
    spark = paragraphs.sparkSession
    families = sorted(r["family"] for r in paragraphs.select("family").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    rows = paragraphs.select(number.cast("double").alias("label"), "variant", grams(F.col("text")).alias("grams"))
    steps = Pipeline(stages=[
        CountVectorizer(inputCol="grams", outputCol="features", minDF=3, binary=True),
        LogisticRegression(family="multinomial", regParam=l1, elasticNetParam=1.0, maxIter=40)])
    notices = spark.createDataFrame(
        [(k, t.replace("*", ""), t.split("*")[1]) for k, texts in NOTICES.items() if k in families for t in texts],
        "family string, text string, name string")
    known = [Notice(*r) for r in notices.select("family", grams(F.col("text")), grams(F.col("name"))).collect()]
    model = LicenceModel(steps.fit(rows.where("variant % 4 <> 3")), families, known, 0.0)
    kept = best_family(model, rows.where((F.col("variant") % 4 == 3) & (F.col("label") == families.index(UNKNOWN))))
    model.at_least = max(0.3, kept.where(F.col("family") != UNKNOWN).agg(F.max("probability")).first()[0] or 0.0)
    return model


def best_family(model: LicenceModel, rows: DataFrame) -> DataFrame:
    scored = model.pipeline.transform(rows)
    return scored.withColumn("family", F.array(*map(F.lit, model.families))[F.col("prediction").cast("int")]).withColumn(
        "probability", F.array_max(vector_to_array("probability"))).drop("features", "rawPrediction", "prediction")


def paragraphs_of(text: Column, notices: list[Notice], shared: float) -> Column:
    """The text's paragraphs, each as the number of its first line and its text.

    Wrapped lines are joined. A line stands alone if it is a whole notice; a
    paragraph ends there, at an empty line and where a line ends a sentence.
    """
    known = F.array(*[F.lit(notice.grams) for notice in notices])

    def whole(line: Column) -> Column:
        return line.rlike(SPEAKS_OF_RIGHTS) & F.exists(F.array(grams(line)), lambda found: F.exists(
            known, lambda notice: F.size(F.array_intersect(notice, found)) >= shared * F.size(notice)))

    # Each line with whether a paragraph has to end before and after it.
    lines = F.transform(F.split(F.translate(text, "\x01\x02", "  "), r"\n"), lambda line: F.struct(line.alias("line"), whole(line).alias("whole")))

    def marked(lines: Column) -> Column:
        def begin(line: Column, i: Column) -> Column:
            last = F.get(lines, i - 1)
            apart = (i == 0) | line["whole"] | last["whole"] | last["line"].rlike(r"""[.!?\u3002]["')\]]*\s*$|^\W*$""")
            return F.concat(F.when(apart, F.concat(F.lit("\x01"), i.cast("string"), F.lit("\x02"))).otherwise("\n"), line["line"])

        return F.array_join(F.transform(lines, begin), "")

    joined = F.transform(F.array(lines), marked)[0]
    return F.transform(F.filter(F.split(joined, "\x01"), lambda p: p.rlike(SPEAKS_OF_RIGHTS)), lambda p: F.struct(
        F.substring_index(p, "\x02", 1).cast("int").alias("paragraph"), F.substring_index(p, "\x02", -1).alias("text")))


def licences(documents: DataFrame, model: LicenceModel, shared: float = 0.6) -> DataFrame:
    """doc_id, paragraph (its first line, from 0), family, probability, likeness
    and text of every licence notice.

    Likeness is the share of a notice's words and pairs that the paragraph
    has, for the closest notice of the family whose name it has; `shared` at
    least is asked. A
    paragraph that speaks of rights without being one of the families is
    returned as unknown. Null and empty texts have no rows.
    """
    spoken = documents.select("doc_id", "text").where(F.col("text").rlike(SPEAKS_OF_RIGHTS))
    paragraphs = spoken.select("doc_id", F.inline(paragraphs_of(F.col("text"), model.notices, shared))).withColumn("grams", grams(F.col("text")))
    def common(words: list[str]) -> Column:
        return F.size(F.array_intersect(F.lit(words), F.col("grams")))

    likeness = F.greatest(*[
        F.when((F.col("family") == n.family) & (common(n.name) == len(n.name)), common(n.grams) / len(n.grams))
        for n in model.notices], F.lit(0.0))
    found = best_family(model, paragraphs).withColumn("likeness", likeness)
    sure = (F.col("probability") >= model.at_least) & (F.col("likeness") >= shared)
    return found.select("doc_id", "paragraph", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"), "probability", "likeness", "text")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences(read_table(spark, folder, "documents"), train(training_paragraphs(spark)))
