-- uses: saved_versions
SELECT * FROM saved_versions QUALIFY version_date = max(version_date) OVER (PARTITION BY series_id)
