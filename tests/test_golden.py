"""A hand-checked measurement report run through parsing and the counters.

The report below is made up for the test; its expected counter values were
derived by hand from the counter definitions.
"""

import datetime as dt
import gzip
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from cellcover.operators import assemble, counters
from cellcover.plans import flows
from cellcover.sources import archives, mro_xml

GOLDEN = """<?xml version="1.0" encoding="UTF-8"?>
<bulkPmMrDataFile>
  <fileHeader startTime="2024-01-01T00:00:00.000" endTime="2024-01-01T00:15:00.000"/>
  <eNB id="100001">
    <measurement>
      <smr>MR.LteScRSRP MR.LteScTadv MR.LteScAOA MR.LteNcRSRP MR.LteNcEarfcn MR.LteNcPci MR.GsmNcellCarrierRSSI</smr>
      <object id="25600257" MmeUeS1apId="1" TimeStamp="2024-01-01T00:00:01.000">
        <v>51 10 180 48 38400 1 NIL</v>
        <v>51 10 180 45 38400 2 NIL</v>
        <v>51 10 180 46 1650 3 NIL</v>
        <v>51 10 180 47 1825 4 NIL</v>
      </object>
      <object id="25600257" MmeUeS1apId="2" TimeStamp="2024-01-01T00:00:02.000">
        <v>31 1 540 30 1650 3 40</v>
        <v>99 1 540 27 1825 4 NIL</v>
      </object>
      <object id="25600257" MmeUeS1apId="3" TimeStamp="2024-01-01T00:00:03.000">
        <v>25 NIL NIL NIL NIL NIL NIL</v>
      </object>
      <object id="25600257" MmeUeS1apId="4" TimeStamp="2024-01-01T00:00:04.000">
        <v>NIL 2 NIL 41 1650 3 NIL</v>
      </object>
      <object id="25600257" MmeUeS1apId="5" TimeStamp="2024-01-01T00:00:05.000">
        <v>61 4 0 50 1650 3 NIL</v>
        <v>61 4 0 NIL 1650 5 NIL</v>
        <v>61 4 0 35 1650 6 NIL</v>
        <v>61 4 0 NIL 38400 1 NIL</v>
        <v>61 4 0 40 9999 7 NIL</v>
      </object>
      <object id="25600257" MmeUeS1apId="1" TimeStamp="2024-01-01T00:00:01.000">
        <v>10 1 1 10 100 9 NIL</v>
      </object>
    </measurement>
    <measurement>
      <smr>MR.LteScPlrULQci1 MR.LteScPlrDLQci1</smr>
      <object id="25600257" MmeUeS1apId="1" TimeStamp="2024-01-01T00:00:01.000">
        <v>1 2</v>
        <v>3 4</v>
      </object>
      <object id="25600257" MmeUeS1apId="9" TimeStamp="2024-01-01T00:00:09.000">
        <v>5 6</v>
      </object>
    </measurement>
  </eNB>
</bulkPmMrDataFile>
""".encode()

NAME = "TD-LTE_MRO_ERICSSON_OMC1_100001_20240101000000.xml"


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


def _containers():
    single_zip = _zip([(NAME, GOLDEN)])
    gz = gzip.compress(GOLDEN)
    # A bundle with the document twice (zip and gz members), a note that is
    # not a document, and a member of bytes that are not gzip.
    bundle = _zip([
        (NAME + ".zip", single_zip),
        ("TD-LTE_MRO_ERICSSON_OMC1_100001_20240101000000_b.xml.gz", gz),
        ("readme.txt", b"not a document"),
        ("TD-LTE_MRO_ERICSSON_OMC1_100001_20240101000000_c.xml.gz", b"\x00\x01broken"),
    ])
    return [
        ("a/" + NAME, GOLDEN),
        ("b/" + NAME + ".zip", single_zip),
        ("c/" + NAME + ".gz", gz),
        ("d/TD-LTE_MRO_ERICSSON_OMC1_20240101000000.zip", bundle),
        ("e/TD-LTE_MRO_ERICSSON_OMC1_20240101000000_t.zip", single_zip[:40]),
    ]


@pytest.fixture(scope="module")
def golden_archives(spark):
    return spark.createDataFrame(_containers(), "path string, content binary")


def test_every_container_yields_the_document(golden_archives):
    docs = archives.bundle_expand(golden_archives).collect()
    assert len(docs) == 5
    assert all(bytes(d.xml) == GOLDEN for d in docs)
    members = sorted(d.member for d in docs if d.member)
    assert members == [NAME + ".zip", "TD-LTE_MRO_ERICSSON_OMC1_100001_20240101000000_b.xml.gz"]


def test_quarantine_lists_broken_inputs(golden_archives):
    q = {(r.path[0], r.kind) for r in assemble.corrupt_quarantine(golden_archives).collect()}
    assert q == {("d", "member"), ("e", "archive")}


def _locked(data):
    """The zip with its entries marked as encrypted: made up for the test."""
    out = bytearray(data)
    for mark, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = out.find(mark)
        while at >= 0:
            out[at + flags] |= 1
            at = out.find(mark, at + 4)
    return bytes(out)


def test_encrypted_zips_are_listed_and_the_rest_loads(spark):
    locked = _locked(_zip([(NAME, GOLDEN)]))
    bundle = _zip([(NAME + ".zip", locked), (NAME + ".gz", gzip.compress(GOLDEN))])
    found = spark.createDataFrame([("a/x.xml.zip", locked), ("b/y.zip", bundle)], "path string, content binary")
    assert [r.member for r in archives.bundle_expand(found).collect()] == [NAME + ".gz"]
    listed = {(r.path[0], r.member, r.kind) for r in assemble.corrupt_quarantine(found).collect()}
    assert listed == {("a", None, "archive"), ("b", NAME + ".zip", "member")}


def test_wrapper_and_root_names_do_not_matter(spark):
    renamed = GOLDEN.replace(b"<eNB ", b"<site ").replace(b"</eNB>", b"</site>").replace(b"bulkPmMrDataFile", b"report")
    both = spark.createDataFrame([("a/" + NAME, GOLDEN), ("b/" + NAME, renamed)], "path string, content binary")
    rows = {"a": [], "b": []}
    for r in mro_xml.report_scan(archives.bundle_expand(both)).collect():
        rows[r.file_id[0]].append(r[1:])
    assert rows["a"] and sorted(rows["a"]) == sorted(rows["b"])
    assert assemble.corrupt_quarantine(both).count() == 0


def test_every_secondary_field_reaches_the_sample(spark):
    header, block = b"MR.LteScPlrULQci1 MR.LteScPlrDLQci1", b"    <measurement>\n      <smr>MR.LteScPlr"
    late = GOLDEN.replace(header, header + b" MR.LteScBSR").replace(b"<v>3 4</v>", b"<v>3 4 17</v>").replace(b"<v>1 2</v>", b"<v>1 2 16</v>")
    late = late.replace(b"</eNB>", b"""<measurement><smr>MR.LteScBSR</smr>
      <object id="25600257" MmeUeS1apId="1" TimeStamp="2024-01-01T00:00:01.000"><v>18</v></object></measurement></eNB>""")
    assert block in late
    found = spark.createDataFrame([("a/" + NAME, late)], "path string, content binary")
    extra = {r.ue_id: [tuple(x) for x in r.extra] for r in assemble.sample_assemble(archives.bundle_expand(found)).collect()}
    assert extra[1] == [("LteScBSR", "18")] and extra[2] == []


def test_late_named_files_are_replayed_by_their_header(spark, tmp_path):
    name = NAME.replace("20240101", "20240106")
    found = spark.createDataFrame([("20240106/1/" + name, GOLDEN)], "path string, content binary")
    run = [found, [dt.date(2024, 1, 1)], str(tmp_path), str(tmp_path / "ledger"), dt.datetime(2024, 1, 7)]
    assert flows.late_backfill(*run).count() == 1
    run[1] = [dt.date(2024, 1, 6)]
    assert flows.late_backfill(*run).count() == 0


def _samples(golden_archives):
    docs = archives.bundle_expand(golden_archives).where(F.col("path").startswith("a/"))
    return assemble.sample_assemble(docs)


def test_samples_first_key_wins_and_secondary_merges(golden_archives):
    s = {r.ue_id: r for r in _samples(golden_archives).collect()}
    assert sorted(s) == [1, 2, 3, 4, 5]
    assert s[1].serving.rsrp == 51 and s[1].object_pos == 0
    assert (s[1].serving.plr_ul_qci1, s[1].serving.plr_dl_qci1) == (3, 4)
    assert s[2].serving.plr_ul_qci1 is None
    assert len(s[5].neighbours) == 5 and s[5].neighbours[1].rsrp is None
    assert all(r.enbid == 100001 and r.eci == 25600257 for r in s.values())


def test_serving_counters(golden_archives):
    r = counters.serving_counters(_samples(golden_archives)).first()
    assert (r.sc_rsrp_valid_counter, r.sc_rsrp_counter, r.sc_rsrp_numerator,
            r.sc_overlapcoverage_counter, r.sc_rsrp_invalid_counter) == (3, 5, -396.0, 1, 1)


def test_neighbour_counters(golden_archives):
    rows = {(r.ltencearfcn, r.ltencpci): r for r in counters.neighbour_counters(_samples(golden_archives)).collect()}
    want = {
        (None, None): (None, 1, None, None, None, None, None, None),
        (1650, 3): (-397, 4, 117, 1, 2, 3, 1, 2),
        (1650, 5): (None, 1, None, None, None, None, None, None),
        (1650, 6): (-106, 1, 26, None, None, None, None, None),
        (1825, 4): (-208, 2, 8, None, 2, 2, 1, 2),
        (9999, 7): (-101, 1, 21, None, None, None, None, None),
        (38400, 1): (-93, 2, 3, 1, 1, 1, 1, 1),
        (38400, 2): (-96, 1, 6, None, 1, 1, 1, 1),
    }
    assert set(rows) == set(want)
    for k, w in want.items():
        r = rows[k]
        got = (r.nc_rsrp_numerator, r.nc_rsrp_counter, r.nc_rsrpdiff_numerator, r.nc_rsrp_diff3_counter,
               r.nc_rsrp_diff6_counter, r.nc_rsrp_diff12_counter, r.nc_rsrp_diff6_valid_counter,
               r.nc_rsrp_diff10_counter)
        assert got == w, k


def test_competitor_counters(golden_archives):
    r = counters.competitor_counters(_samples(golden_archives)).first()
    assert (r.rsrp_avg_cmcc, r.rsrp_count_cmcc, r.rsrp_weak_cmcc) == (-396, 4, 1)
    assert (r.rsrp_avg_chun_nume, r.rsrp_count_chun, r.rsrp_weak_chun_110, r.rsrp_weak_chun_113) == (-412, 4, 1, None)
    assert (r.rsrp_avg_chte_nume, r.rsrp_count_chte, r.rsrp_weak_chte_110, r.rsrp_weak_chte_113) == (-208, 2, 1, 1)
    assert (r.rsrp_avg_inter_cmcc_nume, r.rsrp_count_inter_cmcc, r.rsrp_weak_inter_cmcc) == (-200, 2, None)
    assert r.rsrp_maxavg_cmcc == -316
    assert r.arfcn_str == '{"0":[38400],"1":[1650],"2":[1825],"unknown":[9999]}'


def test_neighbour_and_frequency_coverage(golden_archives):
    s = _samples(golden_archives)
    nc = {(r.ltencearfcn, r.ltencpci): (r.nc_rsrp_count, r.nc_rsrp_accumulate, r.nc_weakcount_110,
                                        r.nc_weakcount_113, r.nc_operator)
          for r in counters.neighbour_coverage(s).collect()}
    assert nc == {
        (1650, 3): (3, -297, 1, None, "1"), (1650, 6): (1, -106, None, None, "1"),
        (1825, 4): (2, -208, 1, 1, "2"), (9999, 7): (1, -101, None, None, None),
        (38400, 1): (1, -93, None, None, "0"), (38400, 2): (1, -96, None, None, "0"),
    }
    fq = {r.freq: (r.freq_rsrp_count, r.freq_rsrp_accumulate, r.freq_weakcount_110, r.freq_weakcount_113,
                   r.nc_operator)
          for r in counters.frequency_coverage(s).collect()}
    assert fq == {1650: (3, -297, 1, None, 1), 1825: (2, -208, 1, 1, 2), 9999: (1, -101, None, None, None),
                  38400: (1, -93, None, None, 0)}


def test_report_scan_positions(golden_archives):
    docs = archives.bundle_expand(golden_archives).where(F.col("path").startswith("a/"))
    rows = mro_xml.report_scan(docs).collect()
    assert len(rows) == 17
    assert {r.object_pos for r in rows} == set(range(8))
    hb = mro_xml.header_bind(docs).where("object_pos = 1 AND row_pos = 1").first()
    assert hb.values[0] == "99" and hb.ivalues[6] is None
