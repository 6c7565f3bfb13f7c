-- uses: report_lines
SELECT Site, report, line_no, line FROM report_lines WHERE source = 'chosen'
