SELECT match_id, column_name, league_code, season_code, source_url, raw_date
FROM (
    SELECT
        match_id, league_code, season_code, source_url, date AS raw_date,
        unnest(['match_id', 'match_date', 'home_team', 'away_team', 'result_ft']) AS column_name,
        unnest([match_id, match_date::VARCHAR, hometeam, awayteam, ftr]) AS value
    FROM $latest_rows LEFT JOIN $parsed_dates USING (date)
)
WHERE value IS NULL
