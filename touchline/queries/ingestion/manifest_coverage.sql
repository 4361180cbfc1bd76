SELECT
    source_url,
    feed IS NOT NULL AS is_expected,
    coalesce(landed, 0) AS landed_rows,
    coalesce(tried, 0) AS attempts,
    last_http_status,
    CASE
        WHEN landed IS NOT NULL THEN 'landed'
        WHEN tried IS NULL THEN 'never_tried'
        ELSE coalesce((MAP {200: 'downloaded', 404: 'not_published'})[last_http_status], 'retry')
    END AS state
FROM $source_manifest
FULL JOIN (SELECT source_url, count(*) AS landed FROM raw_matches GROUP BY 1) USING (source_url)
FULL JOIN (
    SELECT source_url, count(*) AS tried, last(http_status ORDER BY fetched_at, file_id) AS last_http_status
    FROM match_files
    GROUP BY 1
) USING (source_url)
