SELECT
    CASE grouping(feed, source_url) WHEN 0 THEN 'file' WHEN 1 THEN 'feed' ELSE 'total' END AS level,
    feed, source_url,
    count(*) AS row_count,
    count(DISTINCT (source_url, loaded_at)) AS loads,
    max(loaded_at) AS last_loaded_at
FROM (SELECT *, if(season_code = 'all', 'extra', 'main') AS feed FROM raw_matches)
GROUP BY ROLLUP (feed, source_url)
