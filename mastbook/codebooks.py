"""Lookup tables for the configuration's integer codes and cell numbers."""

# Code-to-label mappings by source column. Spelling and polarity differ between LTE and 3G. They
# are deliberately not harmonised, because engineers are used to each technology's labels.
LABELS = {
    "mnl_r_5r64499srt": {
        0: "none",
        1: "UTRAN-EUTRA",
        2: "UTRAN-GERAN",
        3: "EUTRA-GERAN",
        4: "UTRAN-GERAN/CONCURRENT",
        5: "EUTRA-GERAN/CONCURRENT",
        6: "EUTRA-EUTRA",
        7: "EUTRA-EUTRA/EUTRA-GERAN",
        8: "EUTRA-CDMA",
    },
    "ch_direction": {1: "TX", 2: "RX"},
    "lncel_fdd_dl_mimo_mode": {
        0: "SingleTX",
        10: "TXDiv",
        11: "4-way TXDiv",
        30: "Dynamic Open Loop MIMO",
        40: "Closed Loop Mimo",
        41: "Closed Loop MIMO (4x2)",
        43: "Closed Loop MIMO (4x4)",
    },
    "lncel_as_26": {1: "unlocked", 2: "shutting down", 3: "locked"},
    "sib_cll_barred": {0: "barred", 1: "notBarred"},
    "sib_ppcr_55": {0: "Not Reserved", 1: "Reserved"},
    "wcel_acs_31": {0: "Locked", 1: "Unlocked"},
    "wcel_cell_barred": {0: "Barred", 1: "Not barred"},
    "wcel_cell_reserved": {0: "Reserved", 1: "Not reserved"},
}

# The frequency layers in numbering order: cells 1-10 are on the first, 11-20 on the second, ...
LAYERS = (
    "L2100",
    "L1900",
    "L700",
    "L2100-3",
    "NA1",
    "NA2",
    "L600",
    "NA3",
    "NA4",
    "NA5",
    "L2100-2",
)
CELLS_PER_LAYER = 10

# The number of transmit channels that each downlink MIMO mode uses.
REQUIRED_TRANSMITTERS = {
    "SingleTX": 1,
    "TXDiv": 2,
    "4-way TXDiv": 4,
    "Dynamic Open Loop MIMO": 2,
    "Closed Loop Mimo": 2,
    "Closed Loop MIMO (4x2)": 4,
    "Closed Loop MIMO (4x4)": 4,
}

# LTE and 3G state labels that mark a cell as out of service.
LOCKED_STATES = ("locked", "shutting down", "Locked")
BARRED_STATES = ("barred", "Barred")
RESERVED_STATES = ("Reserved",)

# Placeholders for a radio module without a product name and for a missing value in a value list.
UNKNOWN_PRODUCT = "X"
MISSING_VALUE = "nan"
