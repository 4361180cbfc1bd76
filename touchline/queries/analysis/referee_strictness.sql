SELECT
    referee,
    count(*) AS matches,
    sum(home_yellows + away_yellows)::BIGINT AS yellows,
    sum(usual) AS expected_yellows,
    yellows / nullif(expected_yellows, 0) AS strictness,
    sum(away_yellows) / nullif(yellows, 0) AS away_card_share
FROM (
    SELECT *, avg(home_yellows + away_yellows) OVER (PARTITION BY league_code, season_code) AS usual
    FROM $stage_matches
    WHERE home_yellows >= 0 AND away_yellows >= 0
)
WHERE referee != ''
GROUP BY 1
HAVING count(*) >= 10
