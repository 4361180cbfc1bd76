SELECT league_code, season_code, column_name, row_count, filled_rows, filled_rows / row_count AS filled_share
FROM (
    SELECT
        league_code, season_code, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (
            league_code, season_code, source_url, loaded_at, bts_over_2_5, bts_under_2_5, _extra_columns
        )))
    FROM raw_matches
    GROUP BY 1, 2
) UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (league_code, season_code, row_count))))
