SELECT
    records.*,
    row_number() OVER (
        PARTITION BY league_code, season_code, venue
        ORDER BY total_points DESC, goal_difference DESC NULLS LAST, goals_for DESC NULLS LAST, team
    )::INT AS position,
    overall_position
FROM (
    SELECT
        league_code, season_code, venue, team,
        count(*) AS played,
        sum(points)::BIGINT AS total_points,
        sum(goal_difference)::BIGINT AS goal_difference,
        sum(goals_scored)::BIGINT AS goals_for
    FROM $team_matches
    GROUP BY ALL
) AS records
JOIN (SELECT league_code, season_code, team, position AS overall_position FROM $standings)
    USING (league_code, season_code, team)
