WITH
    numbered AS (
        SELECT *, row_number() OVER history AS n, lead(match_id) OVER history IS NULL AS is_last
        FROM $team_matches
        WHERE match_date IS NOT NULL
        WINDOW history AS (PARTITION BY league_code, team ORDER BY match_date, match_id, venue)
    ),
    in_runs AS (
        SELECT *, n - row_number() OVER (PARTITION BY league_code, team, kind ORDER BY n) AS run
        FROM (
            SELECT
                *,
                unnest(['winning', 'unbeaten', 'losing', 'clean_sheet']) AS kind,
                unnest([result = 'W', result != 'L', result = 'L', goals_conceded = 0]) AS holds
            FROM numbered
        )
        WHERE holds
    )
SELECT DISTINCT ON (league_code, team, kind)
    league_code, team, kind,
    count(*) AS matches, min(match_date) AS start_date, max(match_date) AS end_date, bool_or(is_last) AS is_ongoing
FROM in_runs
GROUP BY league_code, team, kind, run
ORDER BY matches DESC, min(n)
