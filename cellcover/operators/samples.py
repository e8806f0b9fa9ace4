"""Sample-level operators over the canonical samples frame.

A sample is one phone report for one serving cell at one instant, keyed by
(file_id, ue_id, ts, eci) within its file. Every counter starts from
``sample_dedup``, which keeps the first object of each key as the parser
does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcover.functions import radio

SAMPLE_KEY = ("file_id", "ue_id", "ts", "eci")


def sample_dedup(samples: DataFrame, columns=None, unique: bool = False) -> DataFrame:
    """First sample per key within each file (lowest object position).

    ``columns`` lists what to carry: column names, or ``{name: Column}`` for
    values computed from the row. Any function of a single row may be
    computed before deduplication, so callers pass only the few derived
    values they need: the shuffle then carries small rows, and the Parquet
    scan reads only the nested fields those values use.

    Implemented as an aggregate with ``min_by`` keyed by the sample key, so
    repeated keys and loaded-twice files are combined map-side before the
    shuffle; a hot key is never gathered raw in one task.

    ``unique=True`` declares that the input already holds one row per key
    (as assembled samples do); the values are then only projected.
    """
    if columns is None:
        columns = list(samples.columns)
    if isinstance(columns, dict):
        named = dict(columns)
    else:
        named = {c: F.col(c) for c in columns}
    named.pop("object_pos", None)
    payload = {k: v for k, v in named.items() if k not in SAMPLE_KEY}
    order = list(columns) if not isinstance(columns, dict) else list(SAMPLE_KEY) + list(payload)
    pos = F.col("object_pos")
    if unique:
        cols = {**{k: F.col(k) for k in SAMPLE_KEY}, **payload, "object_pos": pos}
        return samples.select(*[cols[c].alias(c) for c in order])
    if _all_fixed_width(samples, payload):
        # One min_by per scalar keeps every aggregation buffer fixed-width, so
        # Spark runs a hash aggregate (no sort on either side of the shuffle).
        out = samples.groupBy(*SAMPLE_KEY).agg(
            *[F.min_by(v, pos).alias(k) for k, v in payload.items()], F.min(pos).alias("object_pos")
        )
        return out.select(*order)
    carried = F.struct(*[v.alias(k) for k, v in payload.items()], pos.alias("object_pos"))
    out = samples.groupBy(*SAMPLE_KEY).agg(F.min_by(carried, pos).alias("_s"))
    return out.select(*[F.col(c) if c in SAMPLE_KEY else F.col(f"_s.{c}").alias(c) for c in order])


_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def _all_fixed_width(samples: DataFrame, payload: dict) -> bool:
    types = samples.select(*[v.alias(k) for k, v in payload.items()]).schema
    return all(isinstance(f.dataType, _FIXED_WIDTH) for f in types)


def zipped_neighbours(*fields: str) -> Column:
    """The neighbour rows reduced to the given fields, in order.

    Built from ``neighbours.<field>`` arrays so that the scan reads only
    those nested fields.
    """
    return F.arrays_zip(*[F.col(f"neighbours.{f}").alias(f) for f in fields])


SAMPLE_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, ue_id, ts, eci ORDER BY object_pos) AS rn
  FROM mr_samples) WHERE rn = 1
"""


def rsrp_decode(samples: DataFrame) -> DataFrame:
    """Decoded serving level and the decoded neighbour levels of each sample."""
    return sample_dedup(samples, {
        "sc": radio.sc_dbm(),
        "nc": F.transform(F.col("neighbours.rsrp"), radio.decode_rsrp),
    })


def max_gsm_rssi(samples: DataFrame) -> DataFrame:
    return sample_dedup(samples, {"maxgsmrssi": radio.max_gsm_rssi(zipped_neighbours("gsm_rssi"))})


def best_levels(rows: Column | None = None) -> dict[str, Column]:
    """Per-row serving level, best own level and each competitor's best.

    ``rows`` is the sample's ``decoded_neighbours`` (computed here when not
    given).
    """
    rows = radio.decoded_neighbours(zipped_neighbours("rsrp", "earfcn")) if rows is None else rows
    sc = radio.sc_dbm()
    return {
        "sc": sc,
        "own": radio.own_best_decoded(sc, rows),
        "chun": radio.competitor_best_decoded(rows, 1),
        "chte": radio.competitor_best_decoded(rows, 2),
    }


def with_decoded_neighbours(samples: DataFrame) -> DataFrame:
    """Samples with a ``decoded`` column: each neighbour row's level,
    operator and carrier, projected once so later expressions share it."""
    return samples.select(
        *SAMPLE_KEY, "object_pos", "starttime", "enbid", "serving",
        radio.decoded_neighbours(zipped_neighbours("rsrp", "earfcn")).alias("decoded"),
    )


def with_win(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "win", F.coalesce((F.col("own") > F.col("chun")) & (F.col("own") > F.col("chte")), F.lit(False))
    )


def best_per_operator(samples: DataFrame) -> DataFrame:
    """Per sample: serving level, best own level, each competitor's best, win."""
    return with_win(sample_dedup(with_decoded_neighbours(samples), best_levels(F.col("decoded"))))


def retention_filter(samples: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Stamp each row's expiry date; with ``as_of`` drop rows already expired."""
    out = samples.withColumn("dw_end_date", radio.dw_end_date(F.col("starttime")))
    if as_of is not None:
        out = out.where(F.col("dw_end_date") > F.lit(as_of))
    return out


def watchlist_semi_join(samples: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Samples of watchlisted eNBs only.

    A left-semi join never repeats a sample, whatever repeats the watchlist
    holds. The watchlist is a small dimension, so Catalyst broadcasts it by
    its measured size and the sample side stays unshuffled.
    """
    return samples.join(watchlist.select("enbid"), "enbid", "left_semi")


def serving_detail(samples: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One detail row per deduplicated sample of a watchlisted eNB."""
    s = sample_dedup(
        watchlist_semi_join(samples, watchlist),
        {"starttime": F.col("starttime"), "enbid": F.col("enbid"), "serving": F.col("serving"),
         "maxgsmrssi": radio.max_gsm_rssi(zipped_neighbours("gsm_rssi"))},
    )
    def sv(field: str):
        return F.col(f"serving.{field}")

    return s.select(
        radio.dw_end_date(F.col("starttime")).alias("dw_end_date"),
        F.col("ts").alias("timestamp"),
        F.col("ue_id").alias("mmeues1apid"),
        F.col("enbid").alias("enodebid"),
        F.col("eci").alias("id"),
        "maxgsmrssi",
        sv("rsrp").alias("ltescrsrp"),
        sv("rsrq").alias("ltescrsrq"),
        sv("tadv").alias("ltesctadv"),
        sv("aoa").alias("ltescaoa"),
        sv("phr").alias("ltescphr"),
        sv("sinr_ul").alias("ltescsinrul"),
        sv("ri1").alias("ltescri1"),
        sv("ri2").alias("ltescri2"),
        sv("ri4").alias("ltescri4"),
        sv("ri8").alias("ltescri8"),
        sv("plr_ul_qci1").alias("ltescplrulqci1"),
        sv("plr_dl_qci1").alias("ltescplrdlqci1"),
    )


def neighbour_detail(samples: DataFrame) -> DataFrame:
    """One row per neighbour row of every deduplicated sample.

    Its ``starttime`` is the sample's own timestamp, as the detail table has
    always been filled.
    """
    nb = zipped_neighbours("earfcn", "pci", "rsrp", "gsm_bcch", "gsm_ncc", "gsm_bcc", "gsm_rssi")
    s = sample_dedup(samples, {"starttime": F.col("starttime"), "enbid": F.col("enbid"), "neighbours": nb})
    n = s.select("*", F.explode("neighbours").alias("n"))
    return n.select(
        radio.dw_end_date(F.col("starttime")).alias("dw_end_date"),
        F.col("ts").alias("starttime"),
        F.col("ue_id").alias("mmeues1apid"),
        F.col("enbid").alias("enodebid"),
        F.col("eci").alias("id"),
        F.col("n.earfcn").alias("ltencearfcn"),
        F.col("n.pci").alias("ltencpci"),
        F.col("n.rsrp").alias("ltencrsrp"),
        F.col("n.gsm_bcch").alias("gsmncellbcch"),
        F.col("n.gsm_ncc").alias("gsmncellncc"),
        F.col("n.gsm_bcc").alias("gsmncellbcc"),
        F.col("n.gsm_rssi").alias("gsmncellcarrierrssi"),
    )


# ---------------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect) over the stored
# samples table.

_DEDUP_CTE = "s AS (" + SAMPLE_DEDUP_SQL + ")"

RSRP_DECODE_SQL = "WITH " + _DEDUP_CTE + """
SELECT file_id, ue_id, ts, eci, CASE WHEN serving.rsrp <> 141 THEN serving.rsrp - 141 END AS sc,
       list_transform(neighbours, lambda n: CASE WHEN n.rsrp <> 141 THEN n.rsrp - 141 END) AS nc
FROM s
"""

MAX_GSM_RSSI_SQL = "WITH " + _DEDUP_CTE + """
SELECT file_id, ue_id, ts, eci,
       list_max(list_filter(list_transform(neighbours, lambda n: n.gsm_rssi), lambda x: x >= 0)) AS maxgsmrssi
FROM s
"""

RETENTION_FILTER_SQL = """
SELECT file_id, ue_id, ts, eci, object_pos, CAST(starttime AS DATE) + 93 AS dw_end_date FROM mr_samples
"""

WATCHLIST_SEMI_JOIN_SQL = """
SELECT file_id, enbid, eci, ue_id, ts, object_pos FROM mr_samples
WHERE enbid IN (SELECT enbid FROM enb_watchlist)
"""

SERVING_DETAIL_SQL = "WITH " + _DEDUP_CTE + """
SELECT CAST(starttime AS DATE) + 93 AS dw_end_date, ts AS timestamp, ue_id AS mmeues1apid,
       enbid AS enodebid, eci AS id,
       list_max(list_filter(list_transform(neighbours, lambda n: n.gsm_rssi), lambda x: x >= 0)) AS maxgsmrssi,
       serving.rsrp AS ltescrsrp, serving.rsrq AS ltescrsrq, serving.tadv AS ltesctadv,
       serving.aoa AS ltescaoa, serving.phr AS ltescphr, serving.sinr_ul AS ltescsinrul,
       serving.ri1 AS ltescri1, serving.ri2 AS ltescri2, serving.ri4 AS ltescri4, serving.ri8 AS ltescri8,
       serving.plr_ul_qci1 AS ltescplrulqci1, serving.plr_dl_qci1 AS ltescplrdlqci1
FROM s WHERE enbid IN (SELECT enbid FROM enb_watchlist)
"""

NEIGHBOUR_DETAIL_SQL = "WITH " + _DEDUP_CTE + """,
n AS (SELECT starttime AS st, ts, ue_id, enbid, eci, unnest(neighbours) AS n FROM s)
SELECT CAST(st AS DATE) + 93 AS dw_end_date, ts AS starttime, ue_id AS mmeues1apid, enbid AS enodebid,
       eci AS id, n.earfcn AS ltencearfcn, n.pci AS ltencpci, n.rsrp AS ltencrsrp, n.gsm_bcch AS gsmncellbcch,
       n.gsm_ncc AS gsmncellncc, n.gsm_bcc AS gsmncellbcc, n.gsm_rssi AS gsmncellcarrierrssi
FROM n
"""

DIMENSION_SCAN_SQL = "SELECT DISTINCT enbid FROM enb_watchlist"
