SELECT
    league_code, season_code, team, played, wins, draws, losses, total_points,
    goals_for, goals_against, goal_difference, position, teams_in_league, zone
FROM $league_tables
