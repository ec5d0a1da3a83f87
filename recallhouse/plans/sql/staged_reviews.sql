-- uses: staging_editions
SELECT * EXCLUDE (edition) FROM staging_editions WHERE edition = 'copied'
