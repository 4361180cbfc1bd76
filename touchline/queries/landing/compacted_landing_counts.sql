SELECT
    league_code,
    (SELECT count(*) FROM raw_matches WHERE raw_matches.league_code = kept.league_code) AS rows_before,
    count(match_id) AS played_rows,
    count(*) - count(match_id) AS other_rows,
    count(_extra_columns) AS rows_with_extras,
    min(loaded_at) AS first_loaded_at
FROM (
    FROM $latest_rows
    UNION ALL BY NAME
    SELECT * EXCLUDE (loaded_at), max(loaded_at) AS loaded_at
    FROM raw_matches
    WHERE hometeam IS NULL OR awayteam IS NULL OR fthg IS NULL
    GROUP BY ALL
) AS kept
GROUP BY 1
