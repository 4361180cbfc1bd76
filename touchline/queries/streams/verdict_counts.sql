SELECT
    batch_no, league_code,
    CASE
        WHEN hometeam IS NULL OR awayteam IS NULL THEN 'no_team'
        WHEN fthg IS NULL THEN 'no_score'
        WHEN match_date IS NULL THEN 'bad_date'
        WHEN ftr IS NULL OR ftr NOT IN ('H', 'D', 'A') THEN 'bad_result'
        WHEN league_code NOT IN (SELECT league_code FROM leagues) THEN 'unknown_league'
        ELSE 'accepted'
    END AS verdict,
    count(*) AS row_count
FROM raw_match_updates LEFT JOIN (WITH raw_matches AS (FROM raw_match_updates) FROM $parsed_dates) USING (date)
GROUP BY 1, 2, 3
