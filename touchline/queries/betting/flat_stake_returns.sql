SELECT
    league_code, season_code, strategy,
    count(*) AS bets,
    count(*) FILTER (pick = result_ft) AS bets_won,
    coalesce(sum((MAP {'H': h, 'D': d, 'A': a})[pick]) FILTER (pick = result_ft), 0) AS returned,
    returned / bets AS return_per_bet
FROM (
    SELECT
        *,
        unnest(['home', 'draw', 'away', 'favourite', 'outsider']) AS strategy,
        unnest(['H', 'D', 'A'] || CASE WHEN h < a THEN ['H', 'A'] WHEN a < h THEN ['A', 'H'] ELSE [] END) AS pick
    FROM (SELECT *, odds_home_b365 AS h, odds_draw_b365 AS d, odds_away_b365 AS a FROM $stage_matches)
    WHERE result_ft IN ('H', 'D', 'A') AND h > 1 AND d > 1 AND a > 1 AND isfinite(greatest(h, d, a))
)
WHERE pick IS NOT NULL
GROUP BY 1, 2, 3
