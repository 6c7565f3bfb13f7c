-- uses: observed_hardware
SELECT * EXCLUDE (source) FROM observed_hardware WHERE source = 'newest'
