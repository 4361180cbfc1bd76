SELECT
    CASE grouping(country, tier) WHEN 0 THEN 'tier' WHEN 1 THEN 'country' ELSE 'total' END AS level,
    country, tier,
    count(DISTINCT league_code) AS leagues,
    count(*) AS matches,
    avg(home_goals_ft + away_goals_ft) AS avg_goals,
    count(*) FILTER (result_ft = 'H') / nullif(count(*), 0) AS home_win_share,
    count(*) FILTER (result_ft = 'D') / nullif(count(*), 0) AS draw_share,
    count(*) FILTER (result_ft = 'A') / nullif(count(*), 0) AS away_win_share
FROM (
    SELECT * REPLACE (coalesce(country, 'unknown') AS country, coalesce(tier, 0) AS tier)
    FROM $stage_matches LEFT JOIN leagues USING (league_code)
)
GROUP BY ROLLUP (country, tier)
