"""Schemas of the tables the jobs read and write, as Spark DDL strings."""

from __future__ import annotations

SERVING_STRUCT = (
    "struct<rsrp:int,rsrq:int,tadv:int,aoa:int,phr:int,sinr_ul:int,ri1:int,ri2:int,"
    "ri4:int,ri8:int,plr_ul_qci1:int,plr_dl_qci1:int>"
)
NEIGHBOUR_STRUCT = (
    "struct<rsrp:int,rsrq:int,earfcn:int,pci:int,gsm_bcch:int,gsm_ncc:int,gsm_bcc:int,"
    "gsm_rssi:int,tds_uarfcn:int,tds_cell_param_id:int,tds_pccpch_rscp:int>"
)

SAMPLES = (
    "file_id string, starttime timestamp_ntz, endtime timestamp_ntz, enbid int, eci int, "
    "ue_id bigint, ts timestamp_ntz, object_pos int, "
    f"serving {SERVING_STRUCT}, extra array<struct<name:string,value:string>>, "
    f"neighbours array<{NEIGHBOUR_STRUCT}>"
)

# The 14 additive measures of the competitor counter table, in table order.
CMP_MEASURES = (
    "rsrp_avg_cmcc", "rsrp_count_cmcc", "rsrp_avg_chun_nume", "rsrp_avg_chte_nume",
    "rsrp_count_chun", "rsrp_count_chte", "rsrp_weak_cmcc", "rsrp_weak_chun_110",
    "rsrp_weak_chte_110", "rsrp_weak_chun_113", "rsrp_weak_chte_113",
    "rsrp_avg_inter_cmcc_nume", "rsrp_count_inter_cmcc", "rsrp_weak_inter_cmcc",
)
CMPCOUNTER_COLUMNS = ("starttime", "enbid", "eci") + CMP_MEASURES + ("arfcn_str", "rsrp_maxavg_cmcc")
CMPCOUNTER = (
    "starttime timestamp_ntz, enbid int, eci int, "
    + ", ".join(f"{c} double" for c in CMP_MEASURES)
    + ", arfcn_str string, rsrp_maxavg_cmcc double"
)

SCCOUNTER_COLUMNS = (
    "dw_end_date", "starttime", "enodebid", "id", "sc_rsrp_valid_counter", "sc_rsrp_counter",
    "sc_rsrp_numerator", "sc_overlapcoverage_counter", "sc_rsrp_invalid_counter",
)
SCCOUNTER = (
    "dw_end_date date, starttime timestamp_ntz, enodebid int, id int, sc_rsrp_valid_counter int, "
    "sc_rsrp_counter int, sc_rsrp_numerator double, sc_overlapcoverage_counter int, "
    "sc_rsrp_invalid_counter int"
)

NCCOUNTER_COLUMNS = (
    "dw_end_date", "starttime", "enodebid", "id", "ltencearfcn", "ltencpci", "nc_rsrp_numerator",
    "nc_rsrp_counter", "nc_rsrpdiff_numerator", "nc_rsrp_diff3_counter", "nc_rsrp_diff6_counter",
    "nc_rsrp_diff12_counter", "nc_rsrp_diff6_valid_counter", "nc_rsrp_diff10_counter",
)
NCCOUNTER = (
    "dw_end_date date, starttime timestamp_ntz, enodebid int, id int, ltencearfcn int, ltencpci int, "
    "nc_rsrp_numerator double, nc_rsrp_counter int, nc_rsrpdiff_numerator double, nc_rsrp_diff3_counter int, "
    "nc_rsrp_diff6_counter int, nc_rsrp_diff12_counter int, nc_rsrp_diff6_valid_counter int, "
    "nc_rsrp_diff10_counter int"
)
NCCMPCOUNTER_COLUMNS = (
    "starttime", "enbid", "eci", "ltencearfcn", "ltencpci", "nc_rsrp_count", "nc_rsrp_accumulate",
    "nc_weakcount_110", "nc_weakcount_113", "nc_operator",
)
NCCMPCOUNTER = (
    "starttime timestamp_ntz, enbid int, eci int, ltencearfcn int, ltencpci int, nc_rsrp_count double, "
    "nc_rsrp_accumulate double, nc_weakcount_110 double, nc_weakcount_113 double, nc_operator string"
)
FREQCOUNTER_COLUMNS = (
    "starttime", "enbid", "eci", "freq", "freq_rsrp_count", "freq_rsrp_accumulate",
    "freq_weakcount_110", "freq_weakcount_113", "nc_operator",
)

FREQCOUNTER = (
    "starttime timestamp_ntz, enbid int, eci int, freq int, freq_rsrp_count double, freq_rsrp_accumulate double, "
    "freq_weakcount_110 double, freq_weakcount_113 double, nc_operator double"
)

SCINFO = (
    "dw_end_date date, timestamp timestamp_ntz, mmeues1apid bigint, enodebid int, id int, maxgsmrssi int, "
    "ltescrsrp int, ltescrsrq int, ltesctadv int, ltescaoa int, ltescphr int, ltescsinrul int, ltescri1 int, "
    "ltescri2 int, ltescri4 int, ltescri8 int, ltescplrulqci1 int, ltescplrdlqci1 int"
)

# Stored documents with the report period of their own header.
DOCUMENT_INDEX = (
    "path string, member string, enbid int, starttime timestamp_ntz, endtime timestamp_ntz, "
    "modification_time timestamp_ntz"
)

LEDGER = (
    "nid int, filename string, filetime timestamp_ntz, tasksend timestamp_ntz, "
    "taskbegin timestamp_ntz, taskend timestamp_ntz, status string, route string"
)
LEDGER_COLUMNS = ("nid", "filename", "filetime", "tasksend", "taskbegin", "taskend", "status", "route")

# Column order of the 31-column daily cell report.
CELL_REPORT_COLUMNS = (
    "starttime", "enbid", "eci", "rsrp_count_cmcc", "efct_cell_cmcc", "rsrp_avg",
    "rsrp_coverage_rate_cmcc", "rsrp_weak_cmcc", "weak_cell_cmcc", "rsrp_avg_chun", "rsrp_avg_chte",
    "rsrp_avg_inter_cmcc", "efct_cell_chte", "efct_cell_chun", "rsrp_count_chun", "rsrp_count_chte",
    "rsrp_weak_chun_110", "rsrp_weak_chte_110", "rsrp_weak_chun_113", "rsrp_weak_chte_113",
    "rsrp_coverage_rate_inter_cmcc", "rsrp_coverage_rate_chun_110", "rsrp_coverage_rate_chte_110",
    "rsrp_coverage_rate_chun_113", "rsrp_coverage_rate_chte_113", "opponent_level_110",
    "opponent_level_113", "opponent_level_113_chun", "opponent_level_113_chte",
    "opponent_coverage_rate_min", "cell_coverage_id",
)

DISTRICT_OWN_COLUMNS = (
    "starttime", "city", "country", "sum_rsrp_count_cmcc", "sum_rsrp_weak_cmcc", "sum_mro_cell_cmcc",
    "sum_efct_cell_cmcc", "sta_rsrp_coverage_rate_cmcc", "sum_weak_cell_cmcc",
)

DISTRICT_COMPETITOR_COLUMNS = (
    "starttime", "city", "country", "sum_base_cell_cmcc", "sum_mro_cell_cmcc",
    "cell_base_num_proportion", "sta_rsrp_coverage_rate_cmcc", "sta_rsrp_coverage_rate_chun_110",
    "sta_rsrp_coverage_rate_chte_110", "sta_rsrp_coverage_rate_chun_113",
    "sta_rsrp_coverage_rate_chte_113", "dif_sta_rsrp_coverage_rate_cmcc_chun_110",
    "dif_sta_rsrp_coverage_rate_cmcc_chte_110", "opponent_coverage_110_min",
    "dif_sta_rsrp_coverage_rate_cmcc_chun_113", "dif_sta_rsrp_coverage_rate_cmcc_chte_113",
    "opponent_coverage_113_min", "opponent_level_113_cell_proportion",
    "opponent_level_113_chun_cell_proportion", "opponent_level_113_chte_cell_proportion",
    "opponent_level_113_cell_proportion_min", "opponent_level_113_cell_num",
    "opponent_level_113_chun_cell_num", "opponent_level_113_chte_cell_num", "sum_rsrp_count_cmcc",
    "sum_rsrp_count_chun", "sum_rsrp_count_chte",
)
