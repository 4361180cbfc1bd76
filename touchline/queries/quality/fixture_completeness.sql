WITH counted AS (FROM $stage_matches WHERE season_code != 'all' AND home_team != away_team)
SELECT
    league_code, season_code, teams, matches,
    teams * (teams - 1) AS expected_fixtures,
    expected_fixtures - fixtures AS missing_fixtures,
    repeated_fixtures, fewest_played, most_played,
    missing_fixtures = 0 AND repeated_fixtures = 0 AS is_complete
FROM (
    SELECT
        league_code, season_code,
        sum(n)::BIGINT AS matches, count(*) AS fixtures, count(*) FILTER (n > 1) AS repeated_fixtures
    FROM (SELECT league_code, season_code, home_team, away_team, count(*) AS n FROM counted GROUP BY ALL)
    GROUP BY ALL
)
JOIN (
    SELECT league_code, season_code, count(*) AS teams, min(n) AS fewest_played, max(n) AS most_played
    FROM (
        SELECT league_code, season_code, team, count(*) AS n
        FROM (SELECT *, unnest([home_team, away_team]) AS team FROM counted)
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (league_code, season_code)
