"""Landed archives to XML documents.

Spark has no codec for zip members, so expansion is the one place Python runs
on executors: ``mapInPandas`` over the binary rows that ``binaryFile`` (or a
stored copy of it) yields. Bundles are split into their packed members, which
are shuffled and then inflated one at a time in small Arrow batches, so no
archive passes through the driver and a large bundle keeps many tasks busy.

What a file holds is decided by its bytes, not by its vendor or name: a zip
whose members end in .zip or .gz is a bundle; any other zip yields its first
entry; gzip is inflated; anything else is taken as a plain document.
Archives or members that cannot be opened become error rows, which the
quarantine keeps and the document stream drops.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER_SCHEMA = "path string, member string, packed binary, error_kind string, error string"
EXPANDED_SCHEMA = "path string, member string, entry string, xml binary, error_kind string, error string"

ARCHIVE_COLUMNS = ("path", "content")


def read_landed_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Landed files under a folder, as (path, modification_time, length, content)."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def _make_expander():
    """Build the functions that open archives.

    Everything they need is defined inside this factory, so they are shipped
    to executors by value, which need not import this package.
    """
    import gzip as _gzip
    import io as _io
    import lzma as _lzma
    import struct as _struct
    import zipfile as _zipfile
    import zlib as _zlib

    import pandas as _pd

    # A password-protected or oddly packed entry raises RuntimeError, its
    # subclass NotImplementedError or the packing's own error.
    errors = (
        _zipfile.BadZipFile, _zlib.error, _lzma.LZMAError, _struct.error, EOFError, ValueError, LookupError, OSError,
        RuntimeError,
    )

    def entries(data):
        zf = _zipfile.ZipFile(_io.BytesIO(data))
        return zf, [i for i in zf.infolist() if not i.is_dir()]

    def split(path, content):
        """(member, packed, error_kind, error): a bundle's members, each still
        packed, or the file itself."""
        if content[:4] not in (b"PK\x03\x04", b"PK\x05\x06"):
            yield None, content, None, None
            return
        try:
            zf, infos = entries(content)
        except errors as exc:
            yield None, None, "archive", f"cannot open zip: {exc}"
            return
        packed = [i for i in infos if i.filename.lower().endswith((".zip", ".gz"))]
        if not packed:
            yield None, content, None, None
        for info in packed:
            try:
                yield info.filename, zf.read(info), None, None
            except errors as exc:
                yield info.filename, None, "member", f"cannot open member: {exc}"

    def inflate(path, member, packed):
        """(entry, xml, error_kind, error) of one packed document."""
        name, kind = (path, "archive") if member is None else (member, "member")
        is_zip = packed[:4] in (b"PK\x03\x04", b"PK\x05\x06") if member is None else name.lower().endswith(".zip")
        is_gzip = packed[:2] == b"\x1f\x8b" if member is None else not is_zip
        what = "open member" if member is not None else "open zip" if is_zip else "inflate gzip"
        try:
            if is_zip:
                zf, infos = entries(packed)
                if not infos:
                    raise ValueError("zip has no entry")
                return infos[0].filename, zf.read(infos[0]), None, None
            if is_gzip:
                return None, _gzip.decompress(packed), None, None
        except errors as exc:
            return None, None, kind, f"cannot {what}: {exc}"
        if name.lower().endswith((".zip", ".gz")):
            return None, None, kind, "not a zip or gzip file"
        return None, packed, None, None

    def in_batches(rows, columns, data):
        """Small frames: a few documents, or one that is large."""
        held, size = [], 0
        for row in rows:
            held.append(row)
            size += len(row[data] or b"")
            if len(held) >= 64 or size >= 16 << 20:
                yield _pd.DataFrame(held, columns=columns)
                held, size = [], 0
        if held:
            yield _pd.DataFrame(held, columns=columns)

    def split_batches(batches):
        rows = ((path, *found) for pdf in batches for path, content in zip(pdf["path"], pdf["content"])
                for found in split(path, bytes(content)))
        return in_batches(rows, ["path", "member", "packed", "error_kind", "error"], 2)

    def inflate_batches(batches):
        rows = ((path, member, None, None, kind, error) if kind else (path, member, *inflate(path, member, bytes(packed)))
                for pdf in batches
                for path, member, packed, kind, error in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False))
        return in_batches(rows, ["path", "member", "entry", "xml", "error_kind", "error"], 3)

    return split_batches, inflate_batches


def expand_archives(archives: DataFrame) -> DataFrame:
    """Every document and every unreadable archive or member of the input.

    Document rows have ``xml`` set and no error; error rows carry the kind
    ('archive' or 'member') and a reason. Bundles are first split into their
    members, which are dealt over the cluster while still packed, so one large
    bundle is inflated and parsed by many tasks.
    """
    split_batches, inflate_batches = _make_expander()
    width = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = archives.select(*ARCHIVE_COLUMNS).mapInPandas(split_batches, MEMBER_SCHEMA)
    return members.repartition(width, "path", "member").mapInPandas(inflate_batches, EXPANDED_SCHEMA)


def bundle_expand(archives: DataFrame) -> DataFrame:
    """One row per readable XML document: path, member, entry, xml."""
    e = expand_archives(archives)
    return e.where(F.col("error_kind").isNull()).select("path", "member", "entry", "xml")


def single_file_read(archives: DataFrame) -> DataFrame:
    """Single-document files (.xml.zip, .xml.gz, .xml) as one document each.

    A zip yields its first entry under that entry's name; a gzip its inflated
    bytes under its base name without '.gz'; a plain file itself.
    """
    low = F.lower(F.col("path"))
    singles = archives.where(low.endswith(".xml.zip") | low.endswith(".xml.gz") | low.endswith(".xml"))
    e = expand_archives(singles).where(F.col("error_kind").isNull() & F.col("member").isNull())
    base = F.substring_index(F.col("path"), "/", -1)
    doc_name = F.coalesce(
        F.col("entry"),
        F.when(F.lower(base).endswith(".gz"), F.expr("substring(substring_index(path, '/', -1), 1, length(substring_index(path, '/', -1)) - 3)")),
        base,
    )
    return e.select("path", doc_name.alias("doc_name"), "xml")


def list_landed_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """The listing of a landing tree: one row per file with its source id,
    path relative to ``root``, name, size and modification time.

    Only file metadata is selected, so the binary file source does not read
    file contents. Paths follow ``<date dir>/<nid>/[<sub>/]<file>``.
    """
    df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob).load(root)
        .select("path", "length", "modificationTime")
    )
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(base.split(":", 1)[-1].lstrip("/")), "")
    return df.select(
        F.get(F.split(rel, "/"), 1).try_cast("int").alias("nid"),
        rel.alias("path"),
        F.substring_index(F.col("path"), "/", -1).alias("filename"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
    )
