SELECT
    outcome,
    len([edge FOR edge IN [1.25, 1.5, 2, 2.5, 3, 4, 6, 10] IF edge <= odds])::INT AS band,
    count(*) AS offers,
    count(*) FILTER (outcome = result_ft) AS hits,
    hits / offers AS hit_share,
    avg(1 / odds / (1 / odds_home_avg + 1 / odds_draw_avg + 1 / odds_away_avg)) AS avg_implied
FROM (
    SELECT *, unnest(['H', 'D', 'A']) AS outcome, unnest([odds_home_avg, odds_draw_avg, odds_away_avg]) AS odds
    FROM $stage_matches
    WHERE result_ft IN ('H', 'D', 'A') AND COLUMNS('odds_.*_avg') > 1 AND isfinite(COLUMNS('odds_.*_avg'))
)
GROUP BY 1, 2
