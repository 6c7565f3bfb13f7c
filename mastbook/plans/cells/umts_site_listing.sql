-- uses: umts_cells
SELECT * EXCLUDE (Site), Site FROM umts_cells WHERE Site = 'ZZ00000X'
