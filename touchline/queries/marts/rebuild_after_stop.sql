SELECT
    dataset,
    earlier.row_count AS rows_before,
    if(dataset = 'team_matches', later.row_count, earlier.row_count) AS rows_at_stop,
    later.row_count AS rows_after,
    later.control_total
FROM $dataset_sizes AS earlier
JOIN (WITH raw_matches AS $all_loads FROM $dataset_sizes) AS later USING (dataset)
WHERE dataset NOT IN ('leagues', 'stage_matches')
