WITH tied AS (
    SELECT *, list(team) OVER (PARTITION BY league_code, season_code, total_points) AS level_teams FROM $standings
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY league_code, season_code
        ORDER BY total_points DESC, mini_points DESC, mini_goal_difference DESC, position
    )::INT AS tiebreak_position
FROM (
    SELECT
        league_code, season_code, team, total_points, position,
        len(level_teams) AS tied_teams,
        coalesce(sum(points) FILTER (opponent != team AND opponent IN level_teams), 0)::BIGINT AS mini_points,
        coalesce(sum(sides.goal_difference) FILTER (opponent != team AND opponent IN level_teams), 0)::BIGINT
            AS mini_goal_difference
    FROM tied JOIN $team_matches AS sides USING (league_code, season_code, team)
    GROUP BY ALL
)
