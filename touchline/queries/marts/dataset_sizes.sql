SELECT dataset, layer, stored_as, row_count, column_count, coalesce(control_total, 0)::BIGINT AS control_total
FROM (
    SELECT 'leagues', 'raw', 'table', count(*), 4, sum(tier) FROM leagues
    UNION ALL SELECT 'stage_matches', 'staging', 'view', count(*), 40, sum(home_goals_ft) FROM $stage_matches
    UNION ALL SELECT 'team_matches', 'staging', 'table', count(*), 34, sum(points) FROM $team_matches
    UNION ALL SELECT 'team_seasons', 'analytics', 'table', count(*), 31, sum(played) FROM $team_seasons
    UNION ALL SELECT 'league_tables', 'analytics', 'table', count(*), 34, sum(position) FROM $league_tables
    UNION ALL SELECT 'head_to_head', 'analytics', 'table', count(*), 13, sum(total_meetings) FROM $head_to_head
    UNION ALL SELECT 'referee_stats', 'analytics', 'table', count(*), 15, sum(matches_officiated) FROM $referee_stats
) AS sizes (dataset, layer, stored_as, row_count, column_count, control_total)
