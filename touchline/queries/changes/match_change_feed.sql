WITH
    delivered AS (WITH raw_matches AS (FROM raw_match_updates) FROM $played_rows),
    reports AS (FROM delivered UNION ALL BY NAME FROM $played_rows),
    ranked AS (
        SELECT
            step, match_id, fthg, ftag, ftr, loaded_at, batch_no IS NULL OR batch_no < step AS is_earlier,
            row_number() OVER (
                PARTITION BY step, match_id
                ORDER BY loaded_at DESC, league_code DESC, season_code DESC, source_url DESC, div DESC NULLS LAST,
                    date DESC NULLS LAST, time DESC NULLS LAST, hometeam DESC, awayteam DESC, fthg DESC,
                    ftag DESC NULLS LAST, ftr DESC NULLS LAST
            ) AS place
        FROM (SELECT DISTINCT batch_no AS step, match_id FROM delivered) JOIN reports USING (match_id)
        WHERE batch_no IS NULL OR batch_no <= step
    )
SELECT
    step AS batch_no, match_id,
    CASE
        WHEN was.loaded_at IS NULL THEN 'inserted'
        WHEN (was.fthg, was.ftag, was.ftr) IS DISTINCT FROM (now.fthg, now.ftag, now.ftr) THEN 'corrected'
        WHEN was.loaded_at != now.loaded_at THEN 'reloaded'
        ELSE 'ignored'
    END AS change,
    was.fthg AS old_home_goals, was.ftag AS old_away_goals, was.ftr AS old_result, was.loaded_at AS old_loaded_at,
    now.fthg AS new_home_goals, now.ftag AS new_away_goals, now.ftr AS new_result, now.loaded_at AS new_loaded_at
FROM (FROM ranked WHERE place = 1) AS now
LEFT JOIN (SELECT DISTINCT ON (step, match_id) * FROM ranked WHERE is_earlier ORDER BY place) AS was
    USING (step, match_id)
