SELECT
    league_code, season_code, landed_rows, no_team, no_score,
    landed_rows - no_team - no_score - coalesce(staged, 0) AS superseded,
    coalesce(staged, 0) AS kept
FROM (
    SELECT
        league_code, season_code,
        count(*) AS landed_rows,
        count(*) - count(hometeam || awayteam) AS no_team,
        count(hometeam || awayteam) FILTER (fthg IS NULL) AS no_score
    FROM raw_matches
    GROUP BY ALL
)
LEFT JOIN (SELECT league_code, season_code, count(*) AS staged FROM $latest_rows GROUP BY ALL)
    USING (league_code, season_code)
