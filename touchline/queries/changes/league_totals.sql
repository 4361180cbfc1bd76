SELECT dataset, league_code, count(*) AS row_count,
    coalesce(sum(control), 0)::BIGINT AS control_total, coalesce(sum(value), 0)::BIGINT AS value_total
FROM (
    SELECT 'team_matches' AS dataset, league_code, points AS control, goals_scored AS value FROM $team_matches
    UNION ALL SELECT 'team_seasons', league_code, played, goals_for FROM $team_seasons
    UNION ALL SELECT 'league_tables', league_code, position, total_points FROM $league_tables
    UNION ALL SELECT 'head_to_head', league_code, total_meetings, team_1_total_goals FROM $head_to_head
    UNION ALL SELECT 'referee_stats', NULL, matches_officiated, total_yellows FROM $referee_stats
)
GROUP BY ALL
