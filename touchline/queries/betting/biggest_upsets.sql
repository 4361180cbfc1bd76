SELECT
    league_code,
    row_number() OVER (PARTITION BY league_code ORDER BY odds_win_avg DESC, match_date NULLS LAST, match_id)::INT
        AS upset_rank,
    match_id, season_code, match_date, team, opponent, venue, odds_win_avg
FROM $team_matches
WHERE result = 'W' AND odds_lose_avg > 1 AND odds_win_avg > odds_lose_avg AND isfinite(odds_win_avg)
QUALIFY upset_rank <= 10
