SELECT
    league_code, result_ht,
    count(*) AS matches,
    count(*) FILTER (result_ft = 'H') AS ended_home,
    count(*) FILTER (result_ft = 'D') AS ended_draw,
    count(*) FILTER (result_ft = 'A') AS ended_away,
    count(*) FILTER (result_ft = result_ht) / count(*) AS held_share,
    avg(home_goals_ft + away_goals_ft - home_goals_ht - away_goals_ht) AS avg_second_half_goals
FROM $stage_matches
WHERE result_ht IN ('H', 'D', 'A') AND result_ft IN ('H', 'D', 'A')
GROUP BY ALL
