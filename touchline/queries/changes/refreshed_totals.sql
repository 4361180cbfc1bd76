SELECT 1 AS refresh_no, * FROM $league_totals
UNION ALL
SELECT 2, * FROM (
    WITH raw_match_updates AS (FROM raw_match_updates WHERE batch_no <= 3), raw_matches AS $all_loads
    FROM $league_totals
)
UNION ALL
SELECT 3, * FROM (WITH raw_matches AS $all_loads FROM $league_totals)
