SELECT
    league_code, season_code, team,
    count(*) AS priced_matches,
    sum(points)::BIGINT AS actual_points,
    sum((3 / odds_win_avg + 1 / odds_draw_avg) / (1 / odds_win_avg + 1 / odds_draw_avg + 1 / odds_lose_avg))
        AS expected_points,
    actual_points / expected_points AS points_ratio
FROM $team_matches
WHERE result IS NOT NULL AND COLUMNS('odds_.*_avg') > 1 AND isfinite(COLUMNS('odds_.*_avg'))
GROUP BY 1, 2, 3
