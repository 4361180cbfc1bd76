SELECT
    league_code, season_code, team,
    CASE WHEN was.played IS NULL THEN 'added' WHEN now.played IS NULL THEN 'removed' ELSE 'changed' END AS change,
    was.played AS old_played, now.played AS new_played,
    was.total_points AS old_points, now.total_points AS new_points,
    was.position AS old_position, now.position AS new_position,
    was.zone AS old_zone, now.zone AS new_zone
FROM $standings AS was FULL JOIN $updated_standings AS now USING (league_code, season_code, team)
WHERE old_played IS DISTINCT FROM new_played
    OR old_points != new_points OR old_position != new_position OR old_zone != new_zone
