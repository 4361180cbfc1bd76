FROM (
    SELECT
        match_id, league_code,
        max(h) AS best_home, max(d) AS best_draw, max(a) AS best_away,
        first(bookmaker ORDER BY h DESC, bookmaker) AS home_bookmaker,
        first(bookmaker ORDER BY d DESC, bookmaker) AS draw_bookmaker,
        first(bookmaker ORDER BY a DESC, bookmaker) AS away_bookmaker,
        1 / best_home + 1 / best_draw + 1 / best_away AS booksum
    FROM $quotes
    GROUP BY 1, 2
)
WHERE booksum < 0.999999
