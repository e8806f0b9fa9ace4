"""Constants of the measurement-report domain.

These values fix what the counters and reports mean; changing them changes
results, so they live in one place.
"""

from __future__ import annotations

# Band plan: carrier numbers (EARFCN) of the own network and of the two
# competitors. Operator codes are 0 (own), 1 (competitor "chun") and
# 2 (competitor "chte"); any other EARFCN has no operator.
OWN_EARFCNS = (38400, 38098, 37900, 38950, 38544, 39148, 40936, 39292, 3660, 36275, 39150, 39300)
CHUN_EARFCNS = (1650, 400, 401, 450, 500, 1500, 3770, 40340)
CHTE_EARFCNS = (1825, 100, 2452, 2440, 2446, 41140)
BAND_PLAN = {0: OWN_EARFCNS, 1: CHUN_EARFCNS, 2: CHTE_EARFCNS}

# Raw level codes decode to dBm as code - RSRP_OFFSET; a decoded 0 dBm
# (code 141) is treated as missing.
RSRP_OFFSET = 141

# Coverage thresholds in dBm.
WEAK_DBM = -110
WEAK_DBM_STRICT = -113

# A neighbour counts as overlapping when serving - neighbour <= OVERLAP_DB,
# and a sample overlaps when more than OVERLAP_MIN_NEIGHBOURS do.
OVERLAP_DB = 6
OVERLAP_MIN_NEIGHBOURS = 3
DIFF_THRESHOLDS = (3, 6, 10, 12)

# Cell report: a cell is effective above this many samples, weak below this
# coverage rate; opponent levels use the same rate and a lead margin.
EFFECTIVE_CELL_SAMPLES = 300
WEAK_CELL_RATE = 0.8
OPPONENT_MARGIN = 0.05

# Detail and counter rows expire this many days after their file date.
RETENTION_DAYS = 93

# Metres per timing-advance step, and the jitter bounds of the locator.
TA_STEP_METRES = 78.07095260416666
TA_JITTER = 0.5
AOA_JITTER_DEG = 0.25
GRID_SIZE_METRES = 100.0

# Cover type text of outdoor cells in the cell inventory.
OUTDOOR = "室外"

# Vendor layouts of the landing tree: date-directory format, directory depth
# below the source folder, file extension and processing route.
VENDOR_LAYOUTS = {
    "HUAWEI": ("yyyyMMdd", 1, ".zip", "bundle"),
    "ZTE": ("yyyy-MM-dd", 1, ".zip", "bundle"),
    "POTEVO": ("yyyy-MM-dd", 1, ".zip", "bundle"),
    "ERICSSON": ("yyyyMMdd", 1, ".zip", "single"),
    "NSN": ("yyyyMMdd", 2, ".gz", "single"),
    "DATANG": ("yyyy-MM-dd", 2, ".gz", "bundle"),
}
SINGLE_ROUTE_VENDORS = ("ERICSSON", "NSN")
GZ_VENDORS = ("NSN", "DATANG")

# Hours of listings an hourly discovery run looks back over.
LOOKBACK_HOURS = 4

# Serving fields exported per sample, as named in the <smr> header (without
# the "MR." prefix), and the column each one becomes.
SERVING_FIELDS = (
    ("LteScRSRP", "rsrp"),
    ("LteScRSRQ", "rsrq"),
    ("LteScTadv", "tadv"),
    ("LteScAOA", "aoa"),
    ("LteScPHR", "phr"),
    ("LteScSinrUL", "sinr_ul"),
    ("LteScRI1", "ri1"),
    ("LteScRI2", "ri2"),
    ("LteScRI4", "ri4"),
    ("LteScRI8", "ri8"),
    ("LteScPlrULQci1", "plr_ul_qci1"),
    ("LteScPlrDLQci1", "plr_dl_qci1"),
)

# Neighbour fields, one value per <v> row.
NEIGHBOUR_FIELDS = (
    ("LteNcRSRP", "rsrp"),
    ("LteNcRSRQ", "rsrq"),
    ("LteNcEarfcn", "earfcn"),
    ("LteNcPci", "pci"),
    ("GsmNcellBcch", "gsm_bcch"),
    ("GsmNcellNcc", "gsm_ncc"),
    ("GsmNcellBcc", "gsm_bcc"),
    ("GsmNcellCarrierRSSI", "gsm_rssi"),
    ("TdsNcellUarfcn", "tds_uarfcn"),
    ("TdsCellParameterId", "tds_cell_param_id"),
    ("TdsPccpchRSCP", "tds_pccpch_rscp"),
)

# A block whose header names this field holds the primary samples.
PRIMARY_FIELD = "LteScRSRP"
