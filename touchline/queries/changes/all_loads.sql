FROM (FROM raw_matches UNION ALL SELECT * EXCLUDE (batch_no) FROM raw_match_updates)
