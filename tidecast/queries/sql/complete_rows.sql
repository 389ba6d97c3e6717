-- uses: numeric_sanitize
SELECT * FROM numeric_sanitize WHERE COLUMNS(*) IS NOT NULL
