FROM (
    SELECT
        league_code, season_code, team,
        unnest(['results_add_up', 'goals_add_up', 'points_add_up']) AS check_name,
        unnest([wins + draws + losses, goals_for - goals_against, total_points]) AS left_value,
        unnest([played, goal_difference, 3 * wins + draws]) AS right_value
    FROM $team_seasons
)
WHERE left_value != right_value
