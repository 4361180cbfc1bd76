SELECT
    match_id, league_code, match_date,
    count(*) OVER fixture AS copies,
    first_value(match_id) OVER best_first AS keep_match_id,
    (home_goals_ft IS NOT DISTINCT FROM first_value(home_goals_ft) OVER best_first)
        AND (away_goals_ft IS NOT DISTINCT FROM first_value(away_goals_ft) OVER best_first) AS same_score
FROM $stage_matches
WHERE match_date IS NOT NULL
WINDOW
    fixture AS (PARTITION BY league_code, match_date, lower(home_team), lower(away_team)),
    best_first AS (fixture ORDER BY loaded_at DESC, match_id)
QUALIFY copies > 1
