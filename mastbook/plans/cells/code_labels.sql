-- The label of each code, by coded column.
SELECT * FROM (VALUES
    ('mnl_r_5r64499srt', 0, 'none'),
    ('mnl_r_5r64499srt', 1, 'UTRAN-EUTRA'),
    ('mnl_r_5r64499srt', 2, 'UTRAN-GERAN'),
    ('mnl_r_5r64499srt', 3, 'EUTRA-GERAN'),
    ('mnl_r_5r64499srt', 4, 'UTRAN-GERAN/CONCURRENT'),
    ('mnl_r_5r64499srt', 5, 'EUTRA-GERAN/CONCURRENT'),
    ('mnl_r_5r64499srt', 6, 'EUTRA-EUTRA'),
    ('mnl_r_5r64499srt', 7, 'EUTRA-EUTRA/EUTRA-GERAN'),
    ('mnl_r_5r64499srt', 8, 'EUTRA-CDMA'),
    ('ch_direction', 1, 'TX'),
    ('ch_direction', 2, 'RX'),
    ('lncel_fdd_dl_mimo_mode', 0, 'SingleTX'),
    ('lncel_fdd_dl_mimo_mode', 10, 'TXDiv'),
    ('lncel_fdd_dl_mimo_mode', 11, '4-way TXDiv'),
    ('lncel_fdd_dl_mimo_mode', 30, 'Dynamic Open Loop MIMO'),
    ('lncel_fdd_dl_mimo_mode', 40, 'Closed Loop Mimo'),
    ('lncel_fdd_dl_mimo_mode', 41, 'Closed Loop MIMO (4x2)'),
    ('lncel_fdd_dl_mimo_mode', 43, 'Closed Loop MIMO (4x4)'),
    ('lncel_as_26', 1, 'unlocked'),
    ('lncel_as_26', 2, 'shutting down'),
    ('lncel_as_26', 3, 'locked'),
    ('sib_cll_barred', 0, 'barred'),
    ('sib_cll_barred', 1, 'notBarred'),
    ('sib_ppcr_55', 0, 'Not Reserved'),
    ('sib_ppcr_55', 1, 'Reserved'),
    ('wcel_acs_31', 0, 'Locked'),
    ('wcel_acs_31', 1, 'Unlocked'),
    ('wcel_cell_barred', 0, 'Barred'),
    ('wcel_cell_barred', 1, 'Not barred'),
    ('wcel_cell_reserved', 0, 'Reserved'),
    ('wcel_cell_reserved', 1, 'Not reserved')
) AS labels(column_name, code, label)
