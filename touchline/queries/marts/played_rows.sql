SELECT md5(league_code || '-' || coalesce(date, '<null>') || '-' || hometeam || '-' || awayteam) AS match_id, *
FROM raw_matches
WHERE hometeam IS NOT NULL AND awayteam IS NOT NULL AND fthg IS NOT NULL
