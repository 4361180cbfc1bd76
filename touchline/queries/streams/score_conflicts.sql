WITH scores AS (
    WITH raw_matches AS $all_loads SELECT DISTINCT match_id, fthg, ftag FROM $played_rows WHERE ftag IS NOT NULL
)
SELECT
    match_id,
    one.fthg AS home_goals_1, one.ftag AS away_goals_1, other.fthg AS home_goals_2, other.ftag AS away_goals_2
FROM scores AS one JOIN scores AS other USING (match_id)
WHERE (one.fthg, one.ftag) < (other.fthg, other.ftag)
