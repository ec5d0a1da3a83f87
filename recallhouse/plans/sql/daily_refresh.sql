-- uses: report_editions
SELECT * EXCLUDE (edition) FROM report_editions WHERE edition = 'loaded'
