"""Readers of raw inputs: the landing tree and the source configuration file."""

import datetime as dt
import gzip
import os

from cellcover.operators import manifest
from cellcover.sources import archives

from .oracle import bag


def test_list_landed_files_reads_metadata_only(spark, tmp_path):
    root = tmp_path / "landing"
    files = {
        "20261001/5/72/TD-LTE_MRO_NSN_OMC5_550672_20261001010000_00L000232.xml.gz": gzip.compress(b"<a/>"),
        "2026-10-01/2/TD-LTE_MRO_ZTE_OMC2_20261001001500_00L000553.zip": b"PK\x05\x06" + bytes(18),
    }
    for rel, data in files.items():
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(data)
    rows = archives.list_landed_files(spark, str(root)).collect()
    got = {(r.nid, r.path, r.filename, r.size) for r in rows}
    want = {(int(rel.split("/")[1]), rel, os.path.basename(rel), len(d)) for rel, d in files.items()}
    assert got == want
    assert all(isinstance(r.modification_time, dt.datetime) for r in rows)


def test_source_config_file_in_gbk(spark, tmp_path):
    # Made-up configuration rows; addresses are documentation addresses and
    # the logins are placeholders.
    lines = [
        "1,华为网管01,HUAWEI,城市B,192.0.2.11,reader,secret,21,ftp,/export/mr/omc01/MRO,pasv",
        "11,诺西网管11, nsn,城市B,192.0.2.12,reader,secret,21,ftp,/export/mr/omc11/MRO,pasv",
        "x,retired,ZTE,,,,,,ftp,,",
    ]
    path = tmp_path / "mrnicfg.csv"
    path.write_bytes("\n".join(lines).encode("gbk"))
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    cfg = manifest.source_config_scan(manifest.read_source_config(spark, str(path)))
    assert "user" not in cfg.columns and "password" not in cfg.columns
    assert bag(cfg.select("nid", "vendor", "ip").collect()) == bag(
        [(1, "HUAWEI", "192.0.2.11"), (11, "NSN", "192.0.2.12"), (None, "ZTE", None)]
    )
    names = manifest.read_source_config(spark, str(path)).select("omc_name").collect()
    assert names[0].omc_name == "华为网管01"


def test_read_landed_files_feeds_expansion(spark, tmp_path):
    from .test_golden import GOLDEN, _containers

    root = tmp_path / "landing"
    for rel, data in _containers():
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(data)
    landed = archives.read_landed_files(spark, str(root))
    assert landed.count() == len(_containers())
    docs = archives.bundle_expand(landed).collect()
    assert len(docs) == 5 and all(bytes(d.xml) == GOLDEN for d in docs)
