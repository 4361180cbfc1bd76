WITH
    loads AS (FROM $ranked_rows QUALIFY seniority = min(seniority) OVER (PARTITION BY match_id, loaded_at)),
    runs AS (
        SELECT
            *,
            row_number() OVER (PARTITION BY match_id ORDER BY loaded_at)
                - row_number() OVER (PARTITION BY match_id, fthg, ftag, ftr ORDER BY loaded_at) AS run
        FROM loads
    )
SELECT
    match_id,
    (row_number() OVER versions)::INT AS version_no,
    fthg AS home_goals, ftag AS away_goals, ftr AS result,
    count(*) AS loads,
    min(loaded_at) AS valid_from,
    lead(min(loaded_at)) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM runs
GROUP BY match_id, fthg, ftag, ftr, run
WINDOW versions AS (PARTITION BY match_id ORDER BY min(loaded_at))
