SELECT
    match_id, venue, team, match_date,
    count(*) OVER recent AS form_matches,
    coalesce(sum(points) OVER recent, 0)::BIGINT AS form_points,
    coalesce(sum(goals_scored) OVER recent, 0)::BIGINT AS form_goals_for,
    coalesce(sum(goals_conceded) OVER recent, 0)::BIGINT AS form_goals_against,
    coalesce(string_agg(coalesce(result, '?'), '') OVER recent, '') AS form,
    (match_date - max(match_date) OVER recent)::INT AS rest_days
FROM $team_matches
WHERE match_date IS NOT NULL
WINDOW recent AS (
    PARTITION BY league_code, season_code, team ORDER BY match_date, match_id, venue
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
