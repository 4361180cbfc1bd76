SELECT
    match_id, listed.season_code, listed.league_code,
    count(*) AS landed_rows,
    max(listed.loaded_at) AS last_loaded_at,
    bool_or(listed.season_code = kept.season_code) AS is_kept
FROM $played_rows AS listed JOIN $latest_rows AS kept USING (match_id)
GROUP BY 1, 2, 3
QUALIFY count(*) OVER (PARTITION BY match_id) > 1
