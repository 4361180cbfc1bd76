SELECT
    *,
    row_number() OVER (
        PARTITION BY match_id
        ORDER BY
            loaded_at DESC, league_code DESC, season_code DESC, source_url DESC, div DESC, date DESC, time DESC,
            hometeam DESC, awayteam DESC, fthg DESC, ftag DESC, ftr DESC, hthg DESC, htag DESC, htr DESC,
            referee DESC, hs DESC, as_ DESC, hst DESC, ast DESC, hf DESC, af DESC, hc DESC, ac DESC,
            hy DESC, ay DESC, hr DESC, ar DESC, b365h DESC, b365d DESC, b365a DESC, bwh DESC, bwd DESC, bwa DESC,
            iwh DESC, iwd DESC, iwa DESC, psh DESC, psd DESC, psa DESC, whh DESC, whd DESC, wha DESC,
            vch DESC, vcd DESC, vca DESC, maxh DESC, maxd DESC, maxa DESC, avgh DESC, avgd DESC, avga DESC,
            bts_over_2_5 DESC, bts_under_2_5 DESC, _extra_columns DESC
    ) AS seniority
FROM $played_rows
