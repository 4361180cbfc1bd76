WITH raw_matches AS (FROM raw_matches WHERE loaded_at <= TIMESTAMP '2025-06-01 00:00:00')
FROM $standings
