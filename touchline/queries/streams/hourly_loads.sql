SELECT
    date_trunc('hour', loaded_at) AS window_start,
    if(season_code = 'all', 'extra', 'main') AS feed,
    count(*) AS landed_rows,
    count(*) FILTER (NOT is_played) AS unplayed_rows,
    count(*) FILTER (is_played AND match_date IS NULL) AS bad_dates,
    count(*) FILTER (is_played AND coalesce(ftr, '') NOT IN ('H', 'D', 'A')) AS bad_results
FROM (SELECT *, hometeam IS NOT NULL AND awayteam IS NOT NULL AND fthg IS NOT NULL AS is_played FROM raw_matches)
LEFT JOIN $parsed_dates USING (date)
GROUP BY ALL
