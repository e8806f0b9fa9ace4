"""Typed samples from parsed MRO objects.

A primary block (its header names LteScRSRP) holds one object per phone
report: serving fields come from the object's first ``<v>`` row, the eleven
neighbour fields from every row. The first object of a key
(MmeUeS1apId, TimeStamp, id) within a file wins. Secondary blocks then add
fields (packet-loss rates) to samples seen earlier in the same file; the
object's last row counts and a later object overwrites an earlier one.

All of it is array and struct expressions on the object rows plus one
aggregate (deduplication) and one equi-join (secondary merge), so it stays
JVM-side and partitions by file and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcover import config
from cellcover.functions import files
from cellcover.operators.samples import SAMPLE_KEY, sample_dedup
from cellcover.sources import mro_xml

KNOWN_FIELDS = tuple(n for n, _ in config.SERVING_FIELDS) + tuple(n for n, _ in config.NEIGHBOUR_FIELDS)


def _field(header: Column, values: Column, name: str) -> Column:
    return F.get(values, F.array_position(header, name) - 1)


def _int_field(header: Column, values: Column, name: str) -> Column:
    return _field(header, values, name).try_cast("int")


def objects_of(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Object rows of the readable documents, and the document problems."""
    return objects_from_parsed(mro_xml.parse_documents(docs))


def objects_from_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Object rows and document problems of already parsed documents.

    Sample assembly reads the objects twice (primary samples and secondary
    merge), so callers that parse large inputs should stage ``parsed`` as a
    table or checkpoint first.
    """
    objs = mro_xml.object_rows(mro_xml.block_rows(mro_xml.good_documents(parsed)))
    return objs, mro_xml.document_problems(parsed)


def _object_problem(objs: DataFrame) -> Column:
    header = F.col("header")
    short = F.exists(F.col("v"), lambda x: F.size(mro_xml.split_values(x)) < F.size(header))
    return (
        F.when(F.col("v").isNull() | (F.size("v") == 0), F.lit("object has no <v>"))
        .when(F.col("obj_id").try_cast("int").isNull(), F.lit("object id is not an integer"))
        .when(short, F.lit("<v> has fewer values than its header"))
    )


def object_problems(objs: DataFrame) -> DataFrame:
    """Primary-block objects that cannot become a sample."""
    p = objs.where(F.col("primary")).withColumn("reason", _object_problem(objs)).where(F.col("reason").isNotNull())
    return p.select("path", "member", F.lit("object").alias("kind"), "object_pos", "reason")


def _pos_col(name: str) -> str:
    return f"_p_{name}"


def _with_positions(objs: DataFrame, names) -> DataFrame:
    """Each field's 0-based position in the object's header (its first
    occurrence; NULL when absent), computed once per object so the per-row
    lookups below are plain array indexing."""
    header = F.col("header")
    return objs.select(
        "*", *[F.when(F.array_position(header, n) > 0, F.array_position(header, n) - 1).alias(_pos_col(n)) for n in names]
    )


def _at(values: Column, name: str) -> Column:
    return F.get(values, F.col(_pos_col(name)))


def primary_samples(objs: DataFrame) -> DataFrame:
    """One sample row per loadable primary object (not yet deduplicated)."""
    p = objs.where(F.col("primary")).where(_object_problem(objs).isNull())
    p = _with_positions(p, KNOWN_FIELDS)
    header = F.col("header")
    rows = F.transform(F.col("v"), lambda x: mro_xml.split_values(x))
    first = F.get(rows, 0)
    serving = F.struct(*[_at(first, n).try_cast("int").alias(c) for n, c in config.SERVING_FIELDS])
    neighbours = F.transform(
        rows, lambda r: F.struct(*[_at(r, n).try_cast("int").alias(c) for n, c in config.NEIGHBOUR_FIELDS])
    )
    extra = _other_fields(header, first)
    return p.select(
        "file_id", "starttime", "endtime",
        files.token(F.col("doc_name"), 4).try_cast("int").alias("enbid"),
        F.col("obj_id").try_cast("int").alias("eci"),
        F.col("ue_id_text").try_cast("bigint").alias("ue_id"),
        F.col("ts_text").try_cast("timestamp_ntz").alias("ts"),
        "object_pos",
        serving.alias("serving"),
        extra.alias("extra"),
        neighbours.alias("neighbours"),
    )


SECONDARY_FIELDS = tuple((n, c) for n, c in config.SERVING_FIELDS)


def _other_fields(header: Column, values: Column) -> Column:
    """Names and values of the header fields that have no column of their own."""
    return F.transform(
        F.filter(F.array_distinct(header), lambda n: ~n.isin(*KNOWN_FIELDS)),
        lambda n: F.struct(n.alias("name"), _field(header, values, n).alias("value")),
    )


def secondary_updates(objs: DataFrame, samples: DataFrame) -> DataFrame:
    """Per sample, the fields that secondary blocks set: the serving fields,
    and ``others`` in the order of their objects.

    Only secondary objects after the sample's own object in the same file
    count; for each field the latest such object that names it wins, its
    last <v> giving the value. Samples without any update are absent.
    """
    s = objs.where(~F.col("primary") & (F.size("v") > 0))
    header = F.col("header")
    last = mro_xml.split_values(F.element_at(F.col("v"), -1))
    fields = [
        F.when(F.array_contains(header, n), F.struct(_int_field(header, last, n).alias("v"))).alias(c)
        for n, c in SECONDARY_FIELDS
    ]
    sec = s.select(
        "file_id",
        F.col("ue_id_text").try_cast("bigint").alias("ue_id"),
        F.col("ts_text").try_cast("timestamp_ntz").alias("ts"),
        F.col("obj_id").try_cast("int").alias("eci"),
        F.col("object_pos").alias("sec_pos"),
        *fields,
        _other_fields(header, last).alias("others"),
    )
    j = samples.select(*SAMPLE_KEY, "object_pos").join(sec, list(SAMPLE_KEY)).where(F.col("sec_pos") > F.col("object_pos"))
    upd = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("sec_pos"))).alias(c) for _, c in SECONDARY_FIELDS]
    others = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("sec_pos", "others"))), lambda x: x["others"]))
    return j.groupBy(*SAMPLE_KEY).agg(*upd, others.alias("others"))


def merge_secondary(samples: DataFrame, updates: DataFrame) -> DataFrame:
    """Write the secondary fields over the samples' own; a field that the
    sample lacks is added, and of several values the latest object's stays."""
    renamed = updates.select(*SAMPLE_KEY, *[F.col(c).alias(f"u_{c}") for _, c in SECONDARY_FIELDS], "others")
    j = samples.join(renamed, list(SAMPLE_KEY), "left")
    serving = F.struct(
        *[
            F.when(F.col(f"u_{c}").isNotNull(), F.col(f"u_{c}.v")).otherwise(F.col(f"serving.{c}")).alias(c)
            for _, c in SECONDARY_FIELDS
        ]
    )
    every = F.concat("extra", "others")
    merged = F.transform(
        F.array_distinct(F.transform(every, lambda x: x["name"])),
        lambda n: F.element_at(F.filter(every, lambda x: x["name"] == n), -1),
    )
    extra = F.when(F.size("others") > 0, merged).otherwise(F.col("extra"))
    return j.select(
        "file_id", "starttime", "endtime", "enbid", "eci", "ue_id", "ts", "object_pos",
        serving.alias("serving"), extra.alias("extra"), "neighbours",
    )


def assemble_samples(objs: DataFrame) -> DataFrame:
    """Deduplicated, secondary-merged samples of the object rows."""
    first = sample_dedup(primary_samples(objs))
    return merge_secondary(first, secondary_updates(objs, first))


def sample_assemble(docs: DataFrame) -> DataFrame:
    objs, _ = objects_of(docs)
    return assemble_samples(objs)


def secondary_merge(docs: DataFrame) -> DataFrame:
    """Samples that received secondary fields, with their merged loss rates."""
    objs, _ = objects_of(docs)
    return merged_secondary(objs)


def merged_secondary(objs: DataFrame) -> DataFrame:
    first = sample_dedup(primary_samples(objs))
    upd = secondary_updates(objs, first)
    merged = merge_secondary(first.join(upd.select(*SAMPLE_KEY), list(SAMPLE_KEY), "left_semi"), upd)
    return merged.select(
        *SAMPLE_KEY, F.col("serving.plr_ul_qci1").alias("plr_ul_qci1"), F.col("serving.plr_dl_qci1").alias("plr_dl_qci1")
    )


def corrupt_quarantine(archives: DataFrame) -> DataFrame:
    """Every archive, member, document and object that cannot be loaded.

    Unreadable inputs are listed, never deleted or changed, so the rest of a
    bundle still loads and the problems can be replayed once fixed.
    """
    from cellcover.sources import archives as A

    expanded = A.expand_archives(archives)
    docs = expanded.where(F.col("error_kind").isNull()).select("path", "member", "entry", "xml")
    return quarantine_of(expanded, mro_xml.parse_documents(docs))


def expansion_problems(expanded: DataFrame) -> DataFrame:
    return expanded.where(F.col("error_kind").isNotNull()).select(
        "path", "member", F.col("error_kind").alias("kind"), F.lit(None).cast("int").alias("object_pos"),
        F.col("error").alias("reason"),
    )


def quarantine_of(expanded: DataFrame, parsed: DataFrame) -> DataFrame:
    """The quarantine from expansion results and the parsed documents."""
    objs, doc_problems = objects_from_parsed(parsed)
    return expansion_problems(expanded).unionByName(doc_problems).unionByName(object_problems(objs))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Per source, file day and problem kind: how many distinct archives and
    problems could not be loaded, to watch each vendor's file quality.

    The source and day come from the landing path (``<date dir>/<nid>/...``).
    """
    from cellcover.operators.manifest import date_dir_day

    q = quarantine.select(
        F.get(F.split("path", "/"), 1).try_cast("int").alias("nid"),
        date_dir_day(F.col("path")).alias("day"),
        "kind", "path",
    )
    return q.groupBy("nid", "day", "kind").agg(
        F.countDistinct("path").alias("archives"), F.count(F.lit(1)).alias("problems")
    )
