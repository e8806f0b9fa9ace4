"""MRO XML documents to measurement blocks, objects and ``<v>`` rows.

Documents are parsed whole with Spark's built-in ``from_xml`` (an object-level
row tag would lose the sibling ``<smr>`` header and the file header), then
``posexplode`` turns blocks, objects and rows into rows while keeping their
document positions. Wrapper and root element names are not checked.

Positions: ``block_pos`` counts measurement blocks of the document from 0,
``object_pos`` counts objects over the whole document from 0, ``row_pos``
counts ``<v>`` rows within an object from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcover import config
from cellcover.functions import files

DOCUMENT_SCHEMA = (
    "fileHeader struct<_startTime:string, _endTime:string>, "
    "eNB array<struct<measurement:array<struct<smr:string, "
    "object:array<struct<_id:string, _MmeUeS1apId:string, _TimeStamp:string, v:array<string>>>>>>>, "
    "_corrupt_record string"
)
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def with_file_id(docs: DataFrame) -> DataFrame:
    """file_id = archive path, plus '/' and the member for bundle members;
    doc_name = the name the document was stored under."""
    file_id = F.when(F.col("member").isNotNull(), F.concat_ws("/", "path", "member")).otherwise(F.col("path"))
    doc_name = F.coalesce(F.col("entry"), F.col("member"), files.base_name(F.col("path")))
    return docs.withColumn("file_id", file_id).withColumn("doc_name", doc_name)


def _blocks(document: Column) -> Column:
    return F.flatten(F.transform(F.coalesce(document["eNB"], F.array()), lambda e: F.coalesce(e["measurement"], F.array())))


#: Where a measurement block with content begins.
BLOCK = r"<measurement\b(?:[^>]*[^/>])?>"


def blocks_in_any_wrapper(xml: Column) -> Column:
    """The measurement blocks of a document, whatever its wrappers are named."""
    found = F.array_join(F.regexp_extract_all(xml, F.lit(f"(?s){BLOCK}.*?</measurement>"), F.lit(0)), "")
    return _blocks(F.from_xml(F.concat(F.lit("<report><eNB>"), found, F.lit("</eNB></report>")), DOCUMENT_SCHEMA, XML_OPTIONS))


def parse_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with its parsed tree and header period
    (``keep`` names further input columns to carry along)."""
    d = with_file_id(docs)
    xml = F.col("xml").cast("string")
    parsed = F.from_xml(xml, DOCUMENT_SCHEMA, XML_OPTIONS)
    d = d.select("path", "member", "file_id", "doc_name", *keep, parsed.alias("d"), "xml")
    renamed = F.col("d._corrupt_record").isNull() & (F.size(_blocks(F.col("d"))) < F.regexp_count(xml, F.lit(BLOCK)))
    blocks = F.when(renamed, blocks_in_any_wrapper(xml)).otherwise(_blocks(F.col("d")))
    return d.select(
        "path", "member", "file_id", "doc_name", *keep,
        F.col("d.fileHeader._startTime").try_cast("timestamp_ntz").alias("starttime"),
        F.col("d.fileHeader._endTime").try_cast("timestamp_ntz").alias("endtime"),
        F.col("d._corrupt_record").alias("corrupt"),
        blocks.alias("blocks"),
    )


def document_problems(parsed: DataFrame) -> DataFrame:
    """Documents that are not well-formed or hold no measurement block."""
    bad = parsed.where(F.col("corrupt").isNotNull() | (F.size("blocks") == 0))
    return bad.select(
        "path", "member", F.lit("document").alias("kind"), F.lit(None).cast("int").alias("object_pos"),
        F.when(F.col("corrupt").isNotNull(), F.lit("not well-formed XML"))
        .otherwise(F.lit("no measurement block")).alias("reason"),
    )


def good_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("corrupt").isNull() & (F.size("blocks") > 0))


def header_names(smr: Column) -> Column:
    """Header tokens: the <smr> text stripped, split at single spaces, 'MR.' removed."""
    stripped = F.regexp_replace(smr, r"^\s+|\s+$", "")
    return F.transform(F.split(stripped, " "), lambda n: F.replace(n, F.lit("MR."), F.lit("")))


def split_values(v: Column) -> Column:
    """A <v> row's values: stripped, split at each single space."""
    return F.split(F.regexp_replace(v, r"^\s+|\s+$", ""), " ")


def block_rows(parsed: DataFrame) -> DataFrame:
    """One row per measurement block with its header and global object offset."""
    sizes = F.transform(F.col("blocks"), lambda b: F.coalesce(F.size(b["object"]), F.lit(0)))
    b = parsed.select(
        "path", "member", "file_id", "doc_name", "starttime", "endtime",
        sizes.alias("sizes"), F.posexplode("blocks").alias("block_pos", "b"),
    )
    offset = F.aggregate(F.slice(F.col("sizes"), 1, F.col("block_pos")), F.lit(0), lambda acc, x: acc + x)
    header = header_names(F.col("b.smr"))
    return b.select(
        "path", "member", "file_id", "doc_name", "starttime", "endtime", "block_pos",
        F.col("b.smr").alias("smr"),
        header.alias("header"),
        F.array_contains(header, config.PRIMARY_FIELD).alias("primary"),
        offset.alias("object_offset"),
        F.coalesce(F.col("b.object"), F.array()).alias("objects"),
    )


def object_rows(blocks: DataFrame) -> DataFrame:
    """One row per object, with its attributes and its <v> texts in order."""
    o = blocks.select("*", F.posexplode("objects").alias("pos", "o")).drop("objects")
    return o.select(
        "path", "member", "file_id", "doc_name", "starttime", "endtime", "block_pos", "smr", "header",
        "primary",
        (F.col("object_offset") + F.col("pos")).alias("object_pos"),
        F.col("o._id").alias("obj_id"),
        F.col("o._MmeUeS1apId").alias("ue_id_text"),
        F.col("o._TimeStamp").alias("ts_text"),
        F.col("o.v").alias("v"),
    )


def report_scan(docs: DataFrame) -> DataFrame:
    """One row per <v> element in document order, with its block header,
    object attributes and the file period."""
    objs = object_rows(block_rows(good_documents(parse_documents(docs))))
    r = objs.select("*", F.posexplode("v").alias("row_pos", "vt"))
    return r.select(
        "file_id", "starttime", "endtime", "block_pos", "smr", "object_pos", "obj_id", "ue_id_text",
        "ts_text", "row_pos", F.col("vt").alias("v"),
    )


def bind_values(header: Column, values: Column) -> tuple[Column, Column, Column]:
    """Distinct header names (first position kept) and each name's value."""
    names = F.array_distinct(header)
    vals = F.transform(names, lambda n: F.get(values, F.array_position(header, n) - 1))
    ivals = F.transform(vals, lambda x: x.try_cast("int"))
    return names, vals, ivals


def header_bind(docs: DataFrame) -> DataFrame:
    """Each <v> row's values named by its block header and typed."""
    objs = object_rows(block_rows(good_documents(parse_documents(docs))))
    r = objs.select("file_id", "object_pos", "header", F.posexplode("v").alias("row_pos", "vt"))
    names, vals, ivals = bind_values(F.col("header"), split_values(F.col("vt")))
    return r.select("file_id", "object_pos", "row_pos", names.alias("names"), vals.alias("values"), ivals.alias("ivalues"))


def block_classify(docs: DataFrame) -> DataFrame:
    """Each measurement block marked primary when its header names LteScRSRP."""
    b = block_rows(good_documents(parse_documents(docs)))
    return b.select("file_id", "block_pos", "primary", F.size("objects").alias("objects"))
