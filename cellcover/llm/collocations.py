"""Phrases whose words belong together, mined best first.

A phrase scores by how often it occurs against how often its two parts do. No
continuation of a phrase occurs more often than the phrase itself, which bounds
the score of everything that can grow from it. So only phrases whose bound
reaches a floor are grown, by counting the words around them over the whole
corpus, and the floor of a language sinks until all its best phrases are known.

Counting passes run over numbered words. What they look for reaches them as bit
tables of one fixed size: a bit too many costs time, never a phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellcover.llm.shingles import mix
from cellcover.llm.staging import read_table, stage

BREAK = b"\xff"  # a byte that no text has
BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10)
LONGEST = 4
#: Bits of a table of phrases, and words that a counting pass adds up at once,
#: or up to twice as many.
BITS, AT_ONCE = 1 << 24, 250_000


def numbered_words(documents: DataFrame) -> DataFrame:
    """Blocks of texts of one language as numbers into the block's own words.

    Returns lang, vocabulary, hashes (of language and word), times (how often
    each word occurs), and words: packed unsigned 32-bit numbers, where 0 stands
    for the end of a piece.
    """

    def number(lang: str, texts: list[bytes]) -> tuple:
        known = defaultdict(count(1).__next__, {BREAK: 0})
        found = BREAK.join(texts).lower().translate(BREAKS).replace(BREAK, b" \xff ").split()
        at = np.fromiter(map(known.__getitem__, found), np.uint32, len(found))
        words, seed = list(known)[1:], xxh64_intdigest(lang)
        hashes = np.fromiter((xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))
        return lang, words, hashes.view(np.int64), np.bincount(at, minlength=len(known))[1:], at.tobytes()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = defaultdict(list), 0
            slices = (batch.slice(i, 500) for i in range(0, batch.num_rows, 500))
            rows = (row for part in slices for row in zip(part[0].to_pylist(), part[1].to_pylist(), strict=True))
            for lang, text in chain(rows, [(None, None)]):
                if text is not None:
                    held[lang].append(text.encode())
                    size += len(text)
                if held and (text is None or size > 4_000_000):
                    blocks = list(zip(*(number(*x) for x in held.items()), strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(blocks, (
                        pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()), strict=True)],
                        ["lang", "vocabulary", "hashes", "times", "words"])
                    held, size = defaultdict(list), 0

    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        read, "lang string, vocabulary array<string>, hashes array<long>, times array<long>, words binary")


def phrase_hash(words: list[np.ndarray]) -> np.ndarray:
    """The bit of each phrase, given its first words, its second words, ..."""
    found = np.full(len(words[0]), len(words), np.uint64)
    for x in words:
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + x)
    return found & np.uint64(BITS - 1)


def names(size: int, first: int = 1) -> list[str]:
    return [f"w{i}" for i in range(first, first + size)]


def bit_table(phrases: DataFrame, size: int, first: int = 1) -> np.ndarray:
    """Packed bits of the phrases in the columns w1, w2, ... (from `first` on)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = phrase_hash([np.asarray(c).view(np.uint64) for c in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(3)).astype(np.int32)), pa.array((1 << (at & np.uint64(7)).astype(np.int32)))], ["at", "bit"])

    found = phrases.select(names(size, first)).mapInArrow(place, "at int, bit int").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(BITS // 8, np.uint8)
    table[np.asarray(found["at"])] = np.asarray(found["bits"]).astype(np.uint8)
    return table


def parts(words: np.ndarray, length: int, size: int) -> Iterator[np.ndarray]:
    """The words in parts of about that length, such that each run of `size`
    words is whole in just one of them."""
    for i in range(0, len(words), length):
        yield words[i : i + length + size - 1]


def phrase_counts(
    blocks: DataFrame, size: int, least: int, inside: tuple[int, np.ndarray], any_of: list[tuple[int, int, np.ndarray]],
) -> DataFrame:
    """w1, w2, ... and a, the number of occurrences, of phrases of `size` words
    with at least `least` of them.

    Words are added up in parts, so memory doesn't follow the size of a block.

    Every run of `inside` words in a phrase has to be in that table, and one of
    the runs named by `any_of` (its length, its first word, its table).
    """
    tables, at_once = blocks.sparkSession.sparkContext.broadcast((inside, any_of)), AT_ONCE

    def add_up(blocks: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(blocks)
        (width, all_of), any_of = tables.value
        n = max(len(words) - size + 1, 0)

        def marked(length: int, table: np.ndarray) -> np.ndarray:
            at = phrase_hash([words[i : len(words) - length + 1 + i] for i in range(length)])
            return table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1

        breaks = np.concatenate([[0], np.cumsum(words == 0)])
        take = breaks[size:] == breaks[:-size] if n else np.zeros(0, bool)
        if n:
            whole = marked(width, all_of)
            for i in range(size - width + 1):
                take = take & whole[i : i + n]
            take &= np.logical_or.reduce([marked(length, table)[first : first + n] for length, first, table in any_of])
        at = np.flatnonzero(take)
        found = [words[at + i] for i in range(size)]
        order = np.lexsort(found[::-1]) if len(at) else at
        found = [x[order] for x in found]
        new = np.flatnonzero(np.logical_or.reduce([np.diff(x, prepend=~x[:1]) != 0 for x in found]))
        times = np.diff(np.append(new, len(order)))
        return pa.RecordBatch.from_arrays([*(pa.array(x[new].view(np.int64)) for x in found), pa.array(times, pa.int64())], [*names(size), "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for hashes, words in zip(batch["hashes"], batch["words"], strict=True):
                of_word = np.append(np.uint64(0), np.asarray(hashes.values).view(np.uint64))
                for part in parts(np.frombuffer(words.as_buffer(), np.uint32), at_once, size):
                    held += [of_word[part], np.zeros(1, np.uint64)]
                    total += len(held[-2])
                    if total >= at_once:
                        yield add_up(held)
                        held, total = [], 0
        if held:
            yield add_up(held)

    schema = ", ".join(f"{w} long" for w in names(size))
    found = blocks.select("hashes", "words").mapInArrow(read, f"{schema}, n long")
    return found.groupBy(names(size)).agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def ratio(a: str, parts: Column) -> Column:
    """floor(2000000 * a / parts), exact however large the counts are."""
    return F.call_function("div", F.col(a).cast("decimal(20,0)") * 2000000, parts.cast("decimal(20,0)"))


def scored(phrases: DataFrame, size: int, counts: dict[int, DataFrame]) -> DataFrame:
    """Add lang, the lowest-scoring cut (score, l, r; of equal ones the first)
    and bound, which no phrase that begins with this one can exceed.

    A cut with a part that `counts` lacks is passed over.
    """
    for cut in range(1, size):
        for side, first, n in (("l", 1, cut), ("r", cut + 1, size - cut)):
            own = counts[n].select(*[F.col(a).alias(b) for a, b in zip(names(n), names(n, first), strict=True)], F.col("a").alias(f"{side}{cut}"))
            phrases = phrases.join(own, names(n, first), "left")
    phrases = phrases.join(counts[1].select("w1", "lang"), "w1")
    cuts = F.array(*[F.struct(
        ratio("a", F.col(f"l{i}") + F.col(f"r{i}")).alias("score"), F.lit(i).alias("cut"), F.col(f"l{i}").alias("l"), F.col(f"r{i}").alias("r")) for i in range(1, size)])
    lowest = phrases.withColumn("_cut", F.array_min(F.filter(cuts, lambda x: x["score"].isNotNull())))
    whole = F.forall(cuts, lambda x: x["score"].isNotNull())
    return lowest.select("lang", *names(size), "a", "_cut.score", "_cut.l", "_cut.r", ratio("a", F.col("l1") + F.col("a")).alias("bound"), whole.alias("whole"))


def standing(phrases: DataFrame, size: int, longer: DataFrame | None, covered: int) -> DataFrame:
    """The phrases that no longer one accounts for."""
    if longer is not None:
        for first in (1, 2):
            most = longer.groupBy(names(size, first)).agg(F.max("a").alias(f"_in{first}")).toDF(*names(size), f"_in{first}")
            phrases = phrases.join(most, names(size), "left")
        phrases = phrases.where(100 * F.coalesce(F.greatest("_in1", "_in2"), F.lit(0)) < covered * F.col("a"))
    absent = [F.lit(None).cast("long").alias(w) for w in names(LONGEST - size, size + 1)]
    return phrases.select("lang", *names(size), *absent, "a", "l", "r", "score")


def collocations(documents: DataFrame, limit: int = 2000, least: int = 30, covered: int = 80) -> DataFrame:
    """Each language's `limit` best phrases of two to four words.

    `documents` has lang (null counts as `und`) and text (null is empty); A-Z
    are lower-cased, and no phrase crosses one of .,;:!? or a line break. A
    phrase needs `least` occurrences, and goes if one a word longer has at
    least `covered` per cent of them. Ties go to the more frequent phrase, then
    to the one that sorts first. Returns lang, rank, phrase, a, l, r (the
    occurrences of it and of the two parts that score lowest), n (all words of
    the language) and score. Repeated rows count each time.
    """
    blocks = stage(numbered_words(documents), "numbered-words")
    each = blocks.select("lang", F.explode(F.arrays_zip("vocabulary", "hashes", "times")).alias("_"))
    words = each.groupBy("lang", F.col("_.vocabulary").alias("word"), F.col("_.hashes").alias("w1")).agg(F.sum("_.times").alias("a"))
    counts = {1: stage(words.where(F.col("a") >= least), "words")}
    known = bit_table(counts[1], 1)
    counts[2] = stage(phrase_counts(blocks, 2, least, (1, known), [(1, 0, known)]), "pairs")
    frequent = bit_table(counts[2], 2)
    pairs = stage(scored(counts[2], 2, counts), "scored-pairs")

    wide, left, found = 2 * limit, pairs.select("lang").distinct(), None
    while True:
        # The floor of a language: the score of its `wide`-th pair, or 0.
        nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        best = pairs.join(left, "lang").select("lang", "score", nth.alias("_nth")).where(F.col("_nth") <= wide)
        floors = stage(best.groupBy("lang").agg(F.when(F.count("*") == wide, F.min("score")).otherwise(0).alias("floor")), "floors")
        levels = {2: pairs.join(floors, "lang")}
        for size in (3, LONGEST):
            grown = levels[size - 1]
            around = [(size - 1, 0, bit_table(grown.where("bound >= floor"), size - 1)), (size - 1, 1, bit_table(grown.where("score >= floor"), size - 1))]
            counts[size] = stage(phrase_counts(blocks, size, least, (2, frequent), around), "phrases")
            level = stage(scored(counts[size], size, counts).join(floors, "lang"), "scored-phrases")
            open_cuts = level.where("not whole and score >= floor")
            if size > 3 and not open_cuts.isEmpty():
                # Their last three words were not worth growing, but are needed here.
                wanted = bit_table(open_cuts, 3, 2)
                more = phrase_counts(blocks, 3, least, (2, frequent), [(3, 0, wanted)])
                every = stage(counts[3].union(more).distinct(), "phrases")
                level = stage(scored(counts[size], size, counts | {3: every}).join(floors, "lang"), "scored-phrases")
            levels[size] = level
        best = [standing(levels[n].where("whole and score >= floor"), n, counts.get(n + 1), covered) for n in levels]
        best = stage(best[0].union(best[1]).union(best[2]), "standing")
        settled = best.groupBy("lang").agg(F.count("*").alias("_n")).join(floors, "lang", "right").where(
            (F.col("floor") == 0) | (F.col("_n") >= limit)).select("lang")
        done = best.join(settled, "lang")
        found = done if found is None else found.union(done)
        left = stage(floors.join(settled, "lang", "left_anti").select("lang"), "languages")
        if left.isEmpty():
            break
        wide *= 4

    for w in names(LONGEST):
        found = found.join(counts[1].select(F.col("w1").alias(w), F.col("word").alias(f"_{w}")), w, "left")
    total = blocks.groupBy("lang").agg(F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    phrases = found.withColumn("phrase", F.concat_ws(" ", *[f"_{w}" for w in names(LONGEST)])).join(total, "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
