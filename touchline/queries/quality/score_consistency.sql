SELECT match_id, problem, league_code, season_code
FROM (
    SELECT
        *,
        unnest(['full_time_result', 'half_time_result', 'half_time_goals', 'shots_on_target', 'negative_count'])
            AS problem,
        unnest([
            (MAP {'H': 1, 'D': 0, 'A': -1})[result_ft] != sign(home_goals_ft - away_goals_ft),
            (MAP {'H': 1, 'D': 0, 'A': -1})[result_ht] != sign(home_goals_ht - away_goals_ht),
            home_goals_ht > home_goals_ft OR away_goals_ht > away_goals_ft,
            home_shots_on_target > home_shots OR away_shots_on_target > away_shots,
            list_min([
                home_goals_ft, away_goals_ft, home_goals_ht, away_goals_ht, home_shots, away_shots,
                home_shots_on_target, away_shots_on_target, home_fouls, away_fouls, home_corners, away_corners,
                home_yellows, away_yellows, home_reds, away_reds
            ]) < 0
        ]) AS shows
    FROM $stage_matches
)
WHERE shows
