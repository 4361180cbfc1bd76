SELECT
    *,
    row_number() OVER (
        PARTITION BY league_code
        ORDER BY total_points DESC, goal_difference DESC NULLS LAST, goals_for DESC NULLS LAST, team
    )::INT AS all_time_position
FROM (
    SELECT
        league_code, team,
        count(*) AS seasons,
        sum(played)::BIGINT AS played,
        sum(wins)::BIGINT AS wins,
        sum(total_points)::BIGINT AS total_points,
        sum(goal_difference)::BIGINT AS goal_difference,
        sum(goals_for)::BIGINT AS goals_for,
        count(*) FILTER (position = 1) AS titles,
        count(*) FILTER (zone = 'Relegation') AS relegation_finishes,
        min(position) AS best_position
    FROM $standings
    WHERE season_code != 'all'
    GROUP BY ALL
)
