SELECT
    *,
    row_number() OVER (
        PARTITION BY league_code, season_code, round_no
        ORDER BY total_points DESC, goal_difference DESC, goals_for DESC, team
    )::INT AS position
FROM (
    SELECT
        league_code, season_code, team,
        (row_number() OVER so_far)::INT AS round_no,
        match_date,
        (sum(points) OVER so_far)::BIGINT AS total_points,
        coalesce(sum(goal_difference) OVER so_far, 0)::BIGINT AS goal_difference,
        coalesce(sum(goals_scored) OVER so_far, 0)::BIGINT AS goals_for
    FROM $team_matches
    WHERE match_date IS NOT NULL
    WINDOW so_far AS (PARTITION BY league_code, season_code, team ORDER BY match_date, match_id, venue)
)
