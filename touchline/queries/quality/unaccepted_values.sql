WITH sides AS $team_matches
SELECT dataset, column_name, bad_value, count(*) AS row_count, count(DISTINCT league_code) AS leagues
FROM (
    SELECT 'stage_matches', 'result_ft', result_ft, league_code FROM $stage_matches
        WHERE result_ft NOT IN ('H', 'D', 'A')
    UNION ALL SELECT 'team_matches', 'result', result, league_code FROM sides WHERE result NOT IN ('W', 'D', 'L')
    UNION ALL SELECT 'team_matches', 'points', points::VARCHAR, league_code FROM sides WHERE points NOT IN (0, 1, 3)
    UNION ALL SELECT 'team_matches', 'venue', venue, league_code FROM sides WHERE venue NOT IN ('home', 'away')
    UNION ALL SELECT 'league_tables', 'zone', zone, league_code FROM $league_tables
        WHERE zone NOT IN ('Champions League', 'Europa League', 'Relegation', 'Mid-table')
) AS offenders (dataset, column_name, bad_value, league_code)
GROUP BY ALL
