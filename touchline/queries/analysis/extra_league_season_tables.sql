-- DuckDB respells numbers such as 19.20 and 1e3, so this agrees with the query only for plainly written seasons.
SELECT
    *,
    row_number() OVER (
        PARTITION BY league_code, season_label, division
        ORDER BY total_points DESC, goal_difference DESC NULLS LAST, goals_for DESC NULLS LAST, team
    )::INT AS position
FROM (
    SELECT
        league_code,
        if(json_type(extras, '/season') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), extras ->> '/season', 'unknown')
            AS season_label,
        coalesce(div, '') AS division,
        team,
        count(*) AS played,
        sum(points)::BIGINT AS total_points,
        sum(goals_scored)::BIGINT AS goals_for,
        sum(goal_difference)::BIGINT AS goal_difference
    FROM $team_matches
    JOIN (SELECT match_id, div, try_cast(_extra_columns AS JSON) AS extras FROM $latest_rows) USING (match_id)
    WHERE season_code = 'all'
    GROUP BY ALL
)
