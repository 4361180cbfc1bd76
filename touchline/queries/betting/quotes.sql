SELECT match_id, league_code, season_code, ftr, bookmaker, h, d, a, 1 / h + 1 / d + 1 / a AS booksum
FROM $latest_rows UNPIVOT ((h, d, a) FOR bookmaker IN (
    (b365h, b365d, b365a) AS b365, (bwh, bwd, bwa) AS bw, (iwh, iwd, iwa) AS iw,
    (psh, psd, psa) AS ps, (whh, whd, wha) AS wh, (vch, vcd, vca) AS vc
))
WHERE h > 1 AND d > 1 AND a > 1 AND isfinite(greatest(h, d, a))
