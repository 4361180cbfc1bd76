SELECT
    match_id,
    count(*) AS occurrences,
    count(DISTINCT loaded_at) AS loads,
    count(*) FILTER (loaded_at = latest) AS rows_at_latest
FROM (SELECT *, max(loaded_at) OVER (PARTITION BY match_id) AS latest FROM $played_rows)
GROUP BY 1
HAVING count(*) > 1
