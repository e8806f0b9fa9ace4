"""Ready-made jobs over a folder of stored tables.

Each job takes ``(spark, folder)`` plus optional parameters, reads the
tables it needs from the folder and returns a DataFrame (jobs that publish
files also write them). Parameters that a scheduled run would pass (the
report day, the as-of hour) default to the latest time the data holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcover import config, schemas
from cellcover.functions import files
from cellcover.operators import assemble as P
from cellcover.operators import counters as C
from cellcover.operators import feeds as E
from cellcover.operators import geo as G
from cellcover.operators import manifest as M
from cellcover.operators import reports as R
from cellcover.operators import rollups as U
from cellcover.operators import samples as S
from cellcover.operators import sites as W
from cellcover.operators import trends as T
from cellcover.plans import flows as FL
from cellcover.plans.context import as_date, latest_day, work_dir
from cellcover.sinks.files import union_counters
from cellcover.sources import archives as A
from cellcover.streaming import ingest as ST
from cellcover.sources import mro_xml as X
from cellcover.sources.tables import read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mr_samples")


def _counters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_counters")


def _inventory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_inventory")


def report_day(counters: DataFrame, day=None) -> dt.date:
    return as_date(day) if day is not None else latest_day(counters)


def _daily(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    counters = _counters(spark, folder)
    return R.daily_rollup(counters, report_day(counters, day), mode)


# -- samples and per-file counters -----------------------------------------

def sample_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The first sample of each key within each file."""
    return S.sample_dedup(_samples(spark, folder))


def rsrp_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, the serving and neighbour levels decoded to dBm (code 141 and NULL missing)."""
    return S.rsrp_decode(_samples(spark, folder))


def max_gsm_rssi(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, the strongest non-negative GSM neighbour RSSI (NULL when none), as kept in the serving detail."""
    return S.max_gsm_rssi(_samples(spark, folder))


def best_per_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample: serving level, best own-network level, each competitor's best level and whether own beats both."""
    return S.best_per_operator(_samples(spark, folder))


def serving_counters(spark: SparkSession, folder: str, mode: str = "established") -> DataFrame:
    """Per file and serving cell: samples, covered (>= -110 dBm) and weak samples, level sum and samples with overlapping coverage."""
    return C.serving_counters(_samples(spark, folder), mode=mode)


def overlap_coverage(spark: SparkSession, folder: str, mode: str = "established") -> DataFrame:
    """Per file and cell: samples, and samples hearing more than three neighbours within 6 dB of the serving level."""
    return C.overlap_coverage(_samples(spark, folder), mode=mode)


def neighbour_counters(spark: SparkSession, folder: str, mode: str = "established") -> DataFrame:
    """Per file, cell and neighbour relation: row count, level sums and rows within 3, 6, 10 and 12 dB of the serving level."""
    return C.neighbour_counters(_samples(spark, folder), mode=mode)


def neighbour_coverage(spark: SparkSession, folder: str, mode: str = "established") -> DataFrame:
    """Per file, cell and relation with both levels present: rows, level sum, weak counts and the relation's operator."""
    return C.neighbour_coverage(_samples(spark, folder), mode=mode)


def frequency_coverage(spark: SparkSession, folder: str, mode: str = "established") -> DataFrame:
    """Per file, cell and neighbour carrier: samples whose best neighbour on it is present, the best-level sum and weak counts."""
    return C.frequency_coverage(_samples(spark, folder), mode=mode)


def earfcn_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and cell: the distinct neighbour carriers heard, grouped by operator, as a JSON object."""
    return C.earfcn_sets(_samples(spark, folder))


def competitor_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and cell: own and competitor level sums, counts and weak counts, own-better-than-both counts and the EARFCN sets."""
    return C.competitor_counters(_samples(spark, folder))


def competitor_counters_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor counters in the corrected reading: plain maxima, an absent competitor loses, zero counts are 0."""
    return C.competitor_counters_corrected(_samples(spark, folder))


def operator_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Every neighbour carrier heard, its operator by the band plan, and how many neighbour rows carry it."""
    return C.operator_classify(_samples(spark, folder))


def retention_filter(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Sample rows still inside retention on ``as_of`` (all rows when None)."""
    out = S.retention_filter(_samples(spark, folder), as_date(as_of) if as_of is not None else None)
    return out.select("file_id", "ue_id", "ts", "eci", "object_pos", "dw_end_date")


def watchlist_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Sample rows of watchlisted eNBs only."""
    w = read_table(spark, folder, "enb_watchlist")
    return S.watchlist_semi_join(_samples(spark, folder), w).select(
        "file_id", "enbid", "eci", "ue_id", "ts", "object_pos"
    )


def serving_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One detail row per sample of watchlisted eNBs: keys, strongest GSM RSSI and the raw serving fields."""
    return S.serving_detail(_samples(spark, folder), read_table(spark, folder, "enb_watchlist"))


def neighbour_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One detail row per neighbour row of every sample, all-missing rows included."""
    return S.neighbour_detail(_samples(spark, folder))


def dimension_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct eNB ids of the detail watchlist."""
    return read_table(spark, folder, "enb_watchlist").select("enbid").distinct()


# -- daily cell and district reports ---------------------------------------

def daily_rollup(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """One day's per-file competitor counters summed to one row per eNB and cell."""
    return _daily(spark, folder, day, mode)


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor counters summed per calendar month and cell."""
    return R.monthly_rollup(_counters(spark, folder))


def cell_rates(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """Per cell-day: mean levels and coverage rates of the cell report."""
    return R.cell_rates(_daily(spark, folder, day, mode), mode)


def cell_flags(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """Per cell-day: effective-cell flags per operator and the weak-cell flag."""
    return R.cell_flags(_daily(spark, folder, day, mode), mode)


def opponent_levels(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """Per cell-day: four grades of how far own coverage trails the competitors."""
    return R.opponent_levels(_daily(spark, folder, day, mode), mode)


def min_advantage(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """Per cell-day: the smallest own coverage lead over a competitor at -113 dBm."""
    return R.min_advantage(_daily(spark, folder, day, mode), mode)


def cell_kpis(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """The day's 31-column cell report: mean levels, coverage rates, flags, opponent levels and smallest lead."""
    return R.cell_kpis(_daily(spark, folder, day, mode), mode)


def weak_cell_competitor_check(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """The day's cells with weak own coverage, and whether a competitor covers them better."""
    return R.weak_cell_competitor_check(_daily(spark, folder, day, mode), mode)


def cell_id_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Sector, co-coverage group and eNB of every cell id seen."""
    return R.cell_id_decode(_counters(spark, folder))


def cell_inventory_join_atu(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """The day's cell rollups paired with inventory rows flagged for the own-network report."""
    return R.cell_inventory_join_atu(_daily(spark, folder, day), _inventory(spark, folder))


def cell_inventory_join(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """The day's cell rollups paired with every inventory row of the same cell."""
    return R.cell_inventory_join(_daily(spark, folder, day), _inventory(spark, folder))


def district_base_count(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory cells per city and district."""
    return R.district_base_count(_inventory(spark, folder))


def district_own_report(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """The day's own-network district report: samples, weak samples, reporting and effective cells, coverage, weak outdoor cells."""
    return R.district_own_report(_daily(spark, folder, day, mode), _inventory(spark, folder), mode)


def district_competitor_report(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """The day's 27-column district report comparing own coverage with both competitors."""
    return R.district_competitor_report(_daily(spark, folder, day, mode), _inventory(spark, folder), mode)


def district_rates(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """Per district and day: the five coverage rates as ratios of summed counts, with sample totals."""
    return R.district_rates(_daily(spark, folder, day, mode), _inventory(spark, folder), mode)


def district_gaps(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """Per district and day: own minus each competitor's coverage rate and the smaller gap."""
    return R.district_gaps(_daily(spark, folder, day, mode), _inventory(spark, folder), mode)


def district_opponent_cells(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """Per district and day: reporting cells trailing a competitor at -113 dBm, and their share."""
    return R.district_opponent_cells(_daily(spark, folder, day, mode), _inventory(spark, folder), mode)


def district_base_join(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """Per district and day: reporting cells against inventory cells, districts with a NULL key left out."""
    return R.district_base_join(_daily(spark, folder, day, mode), _inventory(spark, folder), mode)


def district_competitor_report_corrected(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """The district competitor report in the corrected reading: a missing count
    is 0, no weak samples mean full coverage, and the smallest gaps skip
    missing ones."""
    counts = [m for m in schemas.CMP_MEASURES if "_count_" in m or "_weak_" in m]
    return R.district_competitor_report(_daily(spark, folder, day).fillna(0.0, counts), _inventory(spark, folder), "corrected")


# -- trends and reach --------------------------------------------------------

def weak_cell_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken run of days on which a cell's own coverage was weak."""
    return T.weak_cell_streaks(_counters(spark, folder))


def cell_level_distribution(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per day and cell, quantiles of the serving level, from one stored summary
    per file and cell."""
    path = f"{out or work_dir(spark, 'levels')}/level_summaries"
    T.level_summaries(_samples(spark, folder)).write.mode("overwrite").parquet(path)
    return T.cell_level_distribution(spark.read.parquet(path))


def overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and cell, samples with overlapping coverage and the main interferer."""
    return T.overlap_report(_samples(spark, folder))


def voice_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and cell, the packet loss of voice calls under weak and under sufficient coverage."""
    return T.voice_loss_report(_samples(spark, folder))


def district_carrier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, district and carrier, how strongly and completely it is received."""
    return T.district_carrier_report(_samples(spark, folder), _inventory(spark, folder))


def overshoot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell, the samples served from farther away than the next site."""
    return W.overshoot_cells(_samples(spark, folder), read_table(spark, folder, "site_positions"))


def coverage_holes(spark: SparkSession, folder: str, origin=None, size: float = 100.0) -> DataFrame:
    """Connected areas of weak own coverage, and the competitors' coverage there."""
    return W.coverage_holes(W.located_levels(*_geo_inputs(spark, folder)), _origin(spark, folder, origin), size)


# -- landing listing and ledger --------------------------------------------

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mr_landing")


def _sources(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mr_sources")


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mr_ledger")


def _run_hour(landing: DataFrame, hour=None) -> dt.datetime:
    return M.hour_value(hour) if hour is not None else M.latest_file_hour(landing)


def source_config_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Source ids, normalised vendors and connection fields of the configuration, without login secrets."""
    return M.source_config_scan(_sources(spark, folder))


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Latest listing of every landed file, with first and last listing time."""
    return M.manifest_scan(_landing(spark, folder))


def filename_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor, eNB and file hour of every listed file name."""
    return M.filename_metadata(_landing(spark, folder))


def valid_file_filter(spark: SparkSession, folder: str, hour=None) -> DataFrame:
    """Listed MRO files of the run hour with their vendor's extension."""
    landing = _landing(spark, folder)
    return M.valid_file_filter(landing, _sources(spark, folder), _run_hour(landing, hour))


def vendor_route(spark: SparkSession, folder: str) -> DataFrame:
    """The dispatch route (single or bundle) of each listed file by vendor."""
    return M.vendor_route(_landing(spark, folder))


def source_filter(spark: SparkSession, folder: str, source_ids=None) -> DataFrame:
    """Listing rows of the given sources; by default the configured ones."""
    if source_ids is None:
        rows = M.source_vendors(_sources(spark, folder)).select("nid").collect()
        source_ids = [r["nid"] for r in rows]
    return M.source_filter(_landing(spark, folder), source_ids)


def source_hour_plan(spark: SparkSession, folder: str, hours=None) -> DataFrame:
    """Sources x hours; by default the four hours ending at the latest file hour."""
    if hours is None:
        h = M.latest_file_hour(_landing(spark, folder))
        hours = [h - dt.timedelta(hours=i) for i in range(4)]
    return M.source_hour_plan(spark, _sources(spark, folder), [M.hour_value(h) for h in hours])


def new_file_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files that no finished ledger row has seen."""
    return M.new_file_anti_join(_landing(spark, folder), _ledger(spark, folder))


def lookback_filter(spark: SparkSession, folder: str, as_of=None, hours: int = 4) -> DataFrame:
    """Listed files whose hour is the run hour or one of the hours before it."""
    landing = _landing(spark, folder)
    return M.lookback_filter(landing, _run_hour(landing, as_of), hours)


def ledger_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest processing state of every file in the ledger, with its number of sends."""
    return M.ledger_state(_ledger(spark, folder))


def backfill_scan(spark: SparkSession, folder: str, vendors=None, dates=None) -> DataFrame:
    """Listed MRO files of chosen vendors and dates; by default every known
    vendor on the first listed day."""
    landing = _landing(spark, folder)
    vendors = list(config.VENDOR_LAYOUTS) if vendors is None else vendors
    dates = [M.first_listed_day(landing)] if dates is None else dates
    return M.backfill_scan(landing, _sources(spark, folder), vendors, dates)


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of hours in which a configured source delivered no file."""
    return E.feed_gaps(_landing(spark, folder), _sources(spark, folder))


def landed_file_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Where each landed MRO file stopped between listing and samples."""
    archives = _archives(spark, folder)
    parsed, errors = FL.stage_documents(archives, out := out or work_dir(spark, "audit"))
    samples, quarantine = FL.stage_samples(parsed, errors, out)
    return E.landed_file_audit(_landing(spark, folder), _ledger(spark, folder), archives, parsed, samples, quarantine)


# -- location and grid -------------------------------------------------------

def _geo_inputs(spark: SparkSession, folder: str):
    return _samples(spark, folder), read_table(spark, folder, "site_positions"), read_table(spark, folder, "sector_azimuths")


def site_azimuth_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample with its site position and sector azimuth (0 when the sector has none)."""
    return G.site_azimuth_join(*_geo_inputs(spark, folder)).drop("serving")


def ta_aoa_locate(spark: SparkSession, folder: str, jitter: bool = False, seed: int = 0) -> DataFrame:
    """Each sample's estimated position from its site, sector azimuth, timing advance and angle of arrival."""
    return G.ta_aoa_locate(*_geo_inputs(spark, folder), jitter=jitter, seed=seed)


def _origin(spark: SparkSession, folder: str, origin):
    return origin if origin is not None else G.site_origin(read_table(spark, folder, "site_positions"))


def grid_bin(spark: SparkSession, folder: str, origin=None, size: float = 100.0) -> DataFrame:
    """Each located sample's grid square (100 m by default) around an origin, the south-west site corner by default."""
    located = G.locate(G.site_azimuth_join(*_geo_inputs(spark, folder)))
    return G.grid_bin(located, _origin(spark, folder, origin), size)


def grid_coverage_map(spark: SparkSession, folder: str, origin=None, size: float = 100.0) -> DataFrame:
    """Samples, serving-level counts and weak samples per 100 m grid square."""
    located = G.locate(G.site_azimuth_join(*_geo_inputs(spark, folder)))
    return G.grid_coverage_map(located, _origin(spark, folder, origin), size)


# -- rollups from samples ----------------------------------------------------

def neighbour_rollup(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Neighbour-relation coverage summed per day (or calendar month) per cell and relation."""
    return U.neighbour_rollup(_samples(spark, folder), grain)


def top_neighbours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per day and cell, the ten relations reported most often, ranked."""
    return U.top_neighbours(_samples(spark, folder), k)


def sample_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file competitor counters computed from samples and summed to one row per day and cell."""
    return U.sample_daily_rollup(_samples(spark, folder))


# -- archives ----------------------------------------------------------------

def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mr_archives")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return A.bundle_expand(_archives(spark, folder))


def bundle_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable XML document of the landed archives, decided by content: bundle members, single zips, gzips, plain XML."""
    return _documents(spark, folder)


def single_file_read(spark: SparkSession, folder: str) -> DataFrame:
    """The single-document files (.xml.zip, .xml.gz, .xml), one document each with its name."""
    return A.single_file_read(_archives(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed documents, staged as Parquet so that the queries reading them
    twice parse each document once."""
    return FL.stage_documents(_archives(spark, folder), work_dir(spark, "parsed"))[0]


def corrupt_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every archive, member, document and object that cannot be loaded, with
    the reason, written as the table ``quarantine``, so the rest still loads."""
    out = out or work_dir(spark, "quarantine")
    parsed, errors = FL.stage_documents(_archives(spark, folder), out)
    P.quarantine_of(errors, parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per <v> row of every readable document, with block header, object attributes and file period."""
    return X.report_scan(_documents(spark, folder))


def header_bind(spark: SparkSession, folder: str) -> DataFrame:
    """Each <v> row's values named by its block header and typed, NIL as missing."""
    return X.header_bind(_documents(spark, folder))


def block_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each measurement block marked primary (its header names LteScRSRP) or secondary, with its object count."""
    return X.block_classify(_documents(spark, folder))


def sample_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """Typed samples from the archives: first object per key wins, neighbours from every row, secondary fields merged."""
    objs, _ = P.objects_from_parsed(_parsed(spark, folder))
    return P.assemble_samples(objs)


def secondary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Samples that received fields from secondary blocks, with their merged packet-loss rates."""
    objs, _ = P.objects_from_parsed(_parsed(spark, folder))
    return P.merged_secondary(objs)


# -- end-to-end flows and sinks ---------------------------------------------------

def archive_to_counters(spark: SparkSession, folder: str, out: str | None = None, as_of=None) -> DataFrame:
    """Archives to samples, counter tables, serving detail and quarantine."""
    out = out or work_dir(spark, "archive_to_counters")
    return FL.archive_to_counters(
        _archives(spark, folder), read_table(spark, folder, "enb_watchlist"), out,
        as_date(as_of) if as_of is not None else None,
    )


def counter_csv_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Serving counters published as NIL-coded ``*.sccounter.csv`` files and read back."""
    return FL.counter_csv_write(_samples(spark, folder), out or work_dir(spark, "sccounter_csv"))


def counter_file_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Counters written as NIL-coded CSV files, then bulk-loaded back into a counter table."""
    out = out or work_dir(spark, "cmpcounter_load")
    return FL.counter_file_load(_counters(spark, folder), out + "/files", out + "/table")


def daily_report_build(spark: SparkSession, folder: str, day=None, out: str | None = None) -> DataFrame:
    """One day's cell-day rollup, cell report and both district reports, written over that day and exported."""
    counters = _counters(spark, folder)
    return FL.daily_report_build(
        counters, _inventory(spark, folder), report_day(counters, day), out or work_dir(spark, "daily_report")
    )


def report_export(spark: SparkSession, folder: str, day=None, out: str | None = None) -> DataFrame:
    """One day's cell report and both district reports exported as gzip CSV with a header; the cell report read back."""
    counters = _counters(spark, folder)
    return FL.report_export(
        counters, _inventory(spark, folder), report_day(counters, day), out or work_dir(spark, "report_export")
    )


def hourly_discovery(spark: SparkSession, folder: str, as_of=None, ledger_path: str | None = None) -> DataFrame:
    """This hour's new files, recorded as sent in the ledger (by default a
    fresh ledger extension in the work folder)."""
    landing = _landing(spark, folder)
    ledger_path = ledger_path or work_dir(spark, "ledger")
    return FL.hourly_discovery(landing, _sources(spark, folder), _ledger(spark, folder), ledger_path,
                               _run_hour(landing, as_of))


def ledger_append(spark: SparkSession, folder: str, sent_at=None, ledger_path: str | None = None) -> DataFrame:
    """The ledger after recording listed files that are not yet finished as sent; a rerun adds nothing."""
    landing = _landing(spark, folder)
    sent_at = M.hour_value(sent_at) if sent_at is not None else M.latest_listing(landing)
    return FL.ledger_append(landing, _ledger(spark, folder), ledger_path or work_dir(spark, "ledger"), sent_at)


def late_backfill(spark: SparkSession, folder: str, days=None, out: str | None = None, index: str | None = None) -> DataFrame:
    """Rebuild the daily rollup of chosen days from every archive whose
    documents start on them; by default the earliest day of the archives.
    ``index`` is the folder of a document index to spare archives of other days."""
    out = out or work_dir(spark, "late_backfill")
    archives = _archives(spark, folder)
    if days is None:
        # The earliest day named by the archives' file names: read from the
        # paths alone, without inflating any archive.
        name_day = F.to_date(files.file_time(files.base_name(F.col("path"))))
        days = [read_table(spark, folder, "mr_archives", "path").agg(F.min(name_day).alias("d")).first()["d"]]
    days = [as_date(d) for d in days]
    return FL.late_backfill(archives, days, out, out + "/ledger", M.latest_listing(_landing(spark, folder)), index)


# -- streams -------------------------------------------------------------------------

def incremental_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the archive stream until every landed archive is processed; return
    the per-file serving counters it keeps."""
    out = out or work_dir(spark, "incremental_ingest")
    q = ST.start_incremental_ingest(ST.table_stream(spark, folder, "mr_archives", ST.ARCHIVE_SCHEMA), out)
    q.awaitTermination()
    return ST.read_ingested(spark, out)


def incremental_counter_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the archive stream to the end; return the rows of all five per-file
    counter tables it keeps, in one form."""
    out = out or work_dir(spark, "incremental_counter_tables")
    stream = ST.table_stream(spark, folder, "mr_archives", ST.ARCHIVE_SCHEMA)
    ST.start_incremental_ingest(stream, out, watchlist=read_table(spark, folder, "enb_watchlist")).awaitTermination()
    return union_counters(*[FL.measure_rows(t, ST.read_ingested(spark, out, t)) for t in FL.TABLE_SCHEMAS])


def closed_day_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the archive stream to the end; return the serving totals of the days
    that have closed."""
    out = out or work_dir(spark, "closed_days")
    ST.start_closing_days(ST.table_stream(spark, folder, "mr_archives", ST.ARCHIVE_SCHEMA), out).awaitTermination()
    return ST.read_closed_days(spark, out)


def document_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stored documents with their report period; only archives that the
    index doesn't know yet are opened."""
    return FL.index_documents(_archives(spark, folder), out or work_dir(spark, "document_index"))


def tumbling_rollup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the sample stream to the end; return the daily serving totals."""
    out = out or work_dir(spark, "tumbling_rollup")
    q = ST.start_tumbling_rollup(ST.table_stream(spark, folder, "mr_samples", schemas.SAMPLES), out)
    q.awaitTermination()
    return ST.read_rollup(spark, out)


def ledger_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Processing latency of the ledger per source and file hour."""
    return M.ledger_latency(_ledger(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unloadable archives and problems per source, day and kind."""
    return P.quarantine_summary(corrupt_quarantine(spark, folder))


def cell_kpis_corrected(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """The 31-column cell report in the corrected reading: coverage 1.0 for
    cells without weak samples, the least lead over a competitor, and the
    daily own-best sum kept."""
    return cell_kpis(spark, folder, day, "corrected")


def sample_cell_kpis(spark: SparkSession, folder: str, day=None, mode: str = "established") -> DataFrame:
    """The 31-column cell report built straight from samples: per-file
    competitor counters, rolled up to the day's cells, then the KPIs. By
    default the latest day the samples hold."""
    samples = _samples(spark, folder)
    day = as_date(day) if day is not None else latest_day(samples)
    # Every sample of a file carries its header start, so keeping the day's
    # samples keeps exactly the day's files; the filter reaches the scan.
    start = dt.datetime.combine(day, dt.time())
    todays = samples.where(
        (F.col("starttime") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("starttime") < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz"))
    )
    per_file = C.competitor_counters(todays, with_sets=False)
    return R.cell_kpis(R.daily_rollup(per_file, day, mode), mode)


def hourly_run(spark: SparkSession, folder: str, as_of=None, out: str | None = None) -> DataFrame:
    """One hourly cycle over the stored tables: discover new files, process
    their archives into counters and mark them finished in the ledger. By
    default the run hour is the one that first offers the newest stored
    archive."""
    out = out or work_dir(spark, "hourly_run")
    archives = _archives(spark, folder)
    if as_of is None:
        # The run hour that first offers the newest stored archive.
        hours = M.first_discovery_hours(_landing(spark, folder), _sources(spark, folder), _ledger(spark, folder))
        stored = read_table(spark, folder, "mr_archives", "path")
        newest = hours.join(stored, "path", "left_semi").orderBy(F.col("file_hour").desc(), "path").first()
        as_of = newest["run_hour"] if newest else M.latest_file_hour(_landing(spark, folder))
    return FL.hourly_run(
        _landing(spark, folder), _sources(spark, folder), _ledger(spark, folder), archives,
        read_table(spark, folder, "enb_watchlist"), out + "/ledger", out + "/events", out, M.hour_value(as_of),
    )
