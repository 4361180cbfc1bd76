SELECT
    match_id, league_code, season_code,
    if(is_open, pairs[1][1], bts_over_2_5) AS bts_over_2_5,
    if(is_open, pairs[1][2], bts_under_2_5) AS bts_under_2_5
FROM (
    SELECT
        *,
        bts_over_2_5 IS NULL AND bts_under_2_5 IS NULL AS is_open,
        list_filter(
            try_cast([extras ->> ['/avg>2.5', '/avg<2.5'], extras ->> ['/b365>2.5', '/b365<2.5']] AS DOUBLE[][]),
            lambda pair: pair[1] > 1 AND pair[2] > 1 AND isfinite(pair[1]) AND isfinite(pair[2])
        ) AS pairs
    FROM (SELECT *, try_cast(_extra_columns AS JSON) AS extras FROM $latest_rows)
)
