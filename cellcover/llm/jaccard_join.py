"""Exact n-gram Jaccard join of documents, and the groups its links form.

Each distinct shingle set is compared only within tiles: the sets that share a
min-hash key, side by side by size. A hashed bitmap per set bounds the overlap
of a pair from above - every bit that differs is a shingle they don't share -
and only pairs that pass are intersected exactly, as sorted arrays.

A group of thousands of near copies never becomes all its pairs. A first pass
takes a few candidate links per set, which join nearly all copies. A second
looks at every remaining pair of a tile whose ends are still apart, so no link
between groups is lost: only the sets of such pairs are sent on, not the
pairs, and each tile returns one link for two groups that belong together.
Tiles of any size are cut into blocks.

With the default of 40 keys of 4 hashes, a pair right at a similarity of 0.85
(0.8) shares no tile with a chance of 2e-13 (7e-10).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcover.llm.components import components
from cellcover.llm.shingles import mix, shingles
from cellcover.llm.staging import read_table, stage

KEYS, HASHES = 40, 4
MULTIPLIERS = mix(np.arange(1, KEYS * HASHES + 1, dtype=np.uint64)) | np.uint64(1)
#: Sets and shingles that a block of a tile holds on each of its two sides.
BLOCK, BLOCK_SHINGLES = 2000, 2_000_000
FIRST_LINKS = 4


def tile_keys(values: np.ndarray) -> np.ndarray:
    """A set's keys: each joins the least values of several hash functions."""
    least = np.full(len(MULTIPLIERS), 2**64 - 1, np.uint64)
    for i in range(0, len(values), 2048):
        least = np.minimum(least, np.multiply.outer(MULTIPLIERS, values[i : i + 2048]).min(axis=1))
    key = np.arange(KEYS, dtype=np.uint64)
    for part in least.reshape(KEYS, HASHES).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + part)
    return key.view(np.int64)


def bitmap(values: np.ndarray) -> bytes:
    """The values' bits among at least eight times as many, 64 at least: few
    values share a bit, so the bound is close."""
    width = 1 << max(6, int(8 * len(values) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(values & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def set_id(values: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mix(np.array([values.sum() + np.uint64(len(values))])).view(np.int64)[0])


def shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_id (equal for equal sets, null for
    none), the set's bitmap and its tile keys."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ids, bits, keys = [], [], [], []
            for text in batch[2].to_pylist():
                values = shingles(text, words)
                n.append(len(values))
                ids.append(set_id(values) if len(values) else None)
                bits.append(bitmap(values) if len(values) else None)
                keys.append(tile_keys(values) if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(bits, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n_shingles", "set_id", "bits", "keys"])

    return documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
    ).mapInArrow(read, "doc_id long, text_hash long, n_shingles long, set_id long, bits binary, keys array<long>")


class Tile:
    """Bitmaps of a tile's sets, folded to the narrowest one's width."""

    def __init__(self, sizes: list[int], bits: list[bytes], similar: int):
        self.sizes, self.similar = np.array(sizes), similar
        width = min(map(len, bits))
        self.bits = np.stack([
            np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, width // 8)) for b in bits])

    def near(self, i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the others may be as similar to set i as asked, and the
        bits that tell each apart from it."""
        a, b, t = self.sizes[i], self.sizes[others], self.similar
        others = others[(t * np.maximum(a, b) <= 100 * np.minimum(a, b))]
        apart = np.bitwise_count(self.bits[others] ^ self.bits[i]).sum(axis=1, dtype=np.int64)
        near = (100 + t) * apart <= (100 - t) * (a + self.sizes[others])
        return others[near], apart[near]


def closest_links(_: int, ids: list[int], sizes: list[int], bits: list[bytes], similar: int) -> Iterator[tuple[int, int, int]]:
    """Each set's candidate link to the closest one before it."""
    tile = Tile(sizes, bits, similar)
    order = np.argsort(ids)
    for n, i in enumerate(order):
        found, apart = tile.near(i, order[:n])
        if len(found):
            j = apart.argmin()
            yield ids[found[j]], ids[i], int(apart[j])


def open_sets(
    at: int, ids: list[int], sizes: list[int], bits: list[bytes], roots: list[int], stray: list[bool], tiles: list[list[int]], similar: int,
) -> Iterator[tuple[int, bool]]:
    """The sets that may be linked to another group, and the side they are on.

    Two sets that meet in several tiles count only in the first of these.
    """
    tile, root, side = Tile(sizes, bits, similar), np.array(roots), np.array(stray)
    numbers = {t: n for n, t in enumerate(sorted({t for found in tiles for t in found if t < at}))}
    earlier = np.full((len(ids), max(map(len, tiles))), len(numbers))
    for i, found in enumerate(tiles):
        known = [numbers[t] for t in found if t < at]
        earlier[i, : len(known)] = known
    members, wanted = np.flatnonzero(~side), np.zeros(len(ids), bool)
    for i in np.flatnonzero(side):
        found, _ = tile.near(i, members[root[members] != root[i]])
        met = np.zeros(len(numbers) + 1, bool)
        met[earlier[i]] = True
        met[-1] = False
        found = found[~met[earlier[found]].any(axis=1)]
        wanted[found] = True
        wanted[i] = len(found) > 0
    yield from ((ids[i], bool(side[i])) for i in np.flatnonzero(wanted))


def group_links(_: int, roots: list[int], stray: list[bool], values: list[bytes], similar: int) -> Iterator[tuple[int, int]]:
    """Links between groups that have two similar enough sets, one on each
    side; groups that are joined already need no other link."""
    sets = [np.frombuffer(v, np.uint64) for v in values]
    sizes, root, side = np.array([len(v) for v in sets]), np.array(roots), np.array(stray)
    members = np.flatnonzero(~side)
    if not len(members) or side.sum() == 0:
        return
    known, flat = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes[members])[:-1]])
    for i in np.flatnonzero(side):
        if (root[members] == root[i]).all():
            continue
        has = np.zeros(len(known), np.int32)
        place = np.minimum(np.searchsorted(known, sets[i]), len(known) - 1)
        has[place[known[place] == sets[i]]] = 1
        both = np.add.reduceat(has[flat], starts)
        linked = 100 * both >= similar * (sizes[members] + sizes[i] - both)
        for other in np.unique(root[members[linked]]):
            if other != root[i]:
                yield int(other), int(root[i])
                root[root == other] = root[i]


def each_tile(rows: DataFrame, compare: Callable, result: str) -> DataFrame:
    """Apply `compare` to the tile and the other columns of each tile's block.

    The blocks are consecutive rows of sorted partitions: most hold two sets.
    `result` names the long or boolean columns of what it yields; tile and
    block come first.
    """
    schema = pa.schema([(c.split()[0], pa.bool_() if c.endswith("boolean") else pa.int64()) for c in result.split(", ")])
    columns = [c for c in rows.columns if c not in ("tile", "block")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, at, out = [], None, []

        def close() -> None:
            if len(group) > 1:
                out.extend((*at, *found) for found in compare(at[0], *map(list, zip(*group, strict=True))))

        def batch() -> pa.RecordBatch:
            found = zip(*out, strict=True) if out else [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, schema.types, strict=True)], schema=schema)

        for found in batches:
            for tile, block, *rest in zip(*(found.column(c).to_pylist() for c in ("tile", "block", *columns)), strict=True):
                if (tile, block) != at:
                    close()
                    group, at = [], (tile, block)
                group.append(rest)
            yield batch()
            out = []
        close()
        yield batch()

    return rows.repartition("tile", "block").sortWithinPartitions("tile", "block").mapInArrow(run, result)


def verified(links: DataFrame, values: DataFrame, similar: int) -> DataFrame:
    """The links whose sets' exact intersection is large enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch[2].to_pylist(), batch[3].to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= similar * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch[0], batch[1]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = links.join(values.toDF("a", "x"), "a").join(values.toDF("b", "y"), "b")
    return pairs.select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def set_values(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """set_id and values (sorted shingles) of the texts with a wanted doc_id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text, words) for text in batch[0].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([set_id(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                ["set_id", "values"])

    texts = documents.select(F.col("doc_id").cast("long").alias("_doc"), F.coalesce("text", F.lit("")).alias("_text"))
    return texts.join(wanted, F.col("_doc") == F.col("doc_id")).select("_text").mapInArrow(
        read, "set_id long, values binary")


def grouped_texts(documents: DataFrame, words: int = 5, similar: int = 80) -> DataFrame:
    """Group rows by links of at least `similar` per cent Jaccard.

    A row's set is its distinct shingles of `words` words; with fewer words
    the whole sequence is one, and with none (or a null text) the row stays
    alone. Returns doc_id, text_hash (xxhash64 of the text), n_shingles and
    root, which the rows of a group share and lone rows without words lack.
    """
    sets = stage(shingle_sets(documents, words), "shingle-sets")
    first = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    one = stage(sets.join(first, ["set_id", "doc_id"]).dropDuplicates(["set_id"]), "distinct-sets")

    keys = one.select("set_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(
        F.count("*").alias("members"), F.min("set_id").alias("least"), F.max("set_id").alias("_most"),
        F.bit_xor(F.xxhash64("set_id")).alias("tile")).where("least < _most")
    # Near copies meet in many tiles; one of those with the same sets will do.
    tiles = keys.join(shared, "key").select("set_id", "members", "least", "tile").distinct()
    tiles = stage(tiles.join(one.select("set_id", "n_shingles", "bits"), "set_id"), "tiles")

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    spread = F.when(F.col("set_id") == F.col("least"), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("set_id", "tile"), blocks).cast("int")))
    cut = tiles.withColumn("block", F.explode(spread)).select("tile", "block", "set_id", "n_shingles", "bits")
    # A set has at most one link from each of its keys; the closest few will do.
    links = each_tile(cut, partial(closest_links, similar=similar), "tile long, block long, a long, b long, apart long")
    links = links.groupBy("a", "b").agg(F.min("apart").alias("apart")).groupBy("b").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("apart", "a"))), 1, FIRST_LINKS).alias("_near"))
    links = stage(links.select(F.explode("_near.a").alias("a"), "b"), "candidates")

    ends = tiles.select("set_id").distinct()
    values = stage(set_values(documents, first.join(ends, "set_id"), words).dropDuplicates(["set_id"]), "set-values")
    linked = stage(verified(links, values, similar), "linked")
    roots = components(linked)

    rooted = tiles.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    mixed = rooted.groupBy("tile", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).groupBy("tile").agg(
        F.max(F.struct("n", "size", "root")).alias("_main"), F.sum("n").alias("_all"), F.sum("size").alias("_size")).where("_all > _main.n")
    apart = rooted.join(mixed, "tile")
    apart = apart.join(apart.groupBy("set_id").agg(F.collect_set("tile").alias("tiles")), "set_id")
    blocks, stray_blocks = (
        F.greatest(F.ceil(n / BLOCK), F.ceil(size / BLOCK_SHINGLES)).cast("int") for n, size in (
            (F.col("_all"), F.col("_size")), (F.col("_all") - F.col("_main.n"), F.col("_size") - F.col("_main.size"))))
    mine, other = F.pmod(F.xxhash64("set_id", "tile"), blocks), F.pmod(F.xxhash64("tile", "set_id"), stray_blocks)
    columns = ("set_id", "n_shingles", "bits", "root")
    as_member = apart.withColumn("_j", F.explode(F.sequence(F.lit(0), stray_blocks - 1))).select(
        "tile", (mine * stray_blocks + F.col("_j")).alias("block"), *columns, F.lit(False).alias("stray"), "tiles")
    as_stray = apart.where("root <> _main.root").withColumn("_i", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "tile", (F.col("_i") * stray_blocks + other).alias("block"), *columns, F.lit(True).alias("stray"), "tiles")
    wanted = stage(each_tile(
        as_member.union(as_stray), partial(open_sets, similar=similar), "tile long, block long, set_id long, stray boolean"), "open-sets")
    groups = sets.select("doc_id", "text_hash", "n_shingles", "set_id").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    if not wanted.isEmpty():
        whole = wanted.join(values, "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        more = each_tile(
            whole.select("tile", "block", F.coalesce("root", "set_id").alias("root"), "stray", "values"),
            partial(group_links, similar=similar), "tile long, block long, a long, b long")
        merged = components(more.select("a", "b")).toDF("root", "_into")
        groups = groups.join(merged, "root", "left").withColumn("root", F.coalesce("_into", "root"))
    return groups.select("doc_id", "text_hash", "n_shingles", "root")


def similar_groups(documents: DataFrame, words: int = 5, similar: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id of the group,
    for the groups of `grouped_texts`.

    Other columns are ignored; rows that repeat a doc_id are compared and
    returned one by one.
    """
    ids = grouped_texts(documents, words, similar)
    least = ids.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("_first"))
    return ids.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("_first", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, folder, "documents"), words=4, similar=85)
