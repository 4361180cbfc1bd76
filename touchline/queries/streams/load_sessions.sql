SELECT
    league_code,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    count(*) AS landed_rows,
    count(fthg) FILTER (hometeam IS NOT NULL AND awayteam IS NOT NULL) AS played_rows
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY league_code ORDER BY loaded_at) AS run
    FROM (
        SELECT *, loaded_at - lag(loaded_at) OVER (PARTITION BY league_code ORDER BY loaded_at) AS pause
        FROM raw_matches
    )
)
GROUP BY league_code, run
