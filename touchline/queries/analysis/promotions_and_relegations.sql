WITH years AS (
    SELECT DISTINCT ON (country, team, start_year)
        *, 1970 + (try_cast(season_code[1:2] AS INT) + 30) % 100 AS start_year
    FROM $standings JOIN leagues USING (league_code)
    WHERE regexp_full_match(season_code, '\d{4}') AND country IS NOT NULL AND tier IS NOT NULL
    ORDER BY played DESC, league_code, season_code
)
SELECT
    country, team, now.start_year,
    if(now.tier < was.tier, 'promoted', 'relegated') AS movement,
    was.league_code AS from_league, was.position AS from_position, was.zone AS from_zone,
    now.league_code AS to_league, now.position AS to_position
FROM years AS was JOIN years AS now USING (country, team)
WHERE now.start_year = was.start_year + 1 AND now.tier != was.tier
