-- Every landed event row, flattened, repeats kept.
SELECT fixture_id AS match_id, time.elapsed AS minute, time.extra AS minute_extra,
       team.id AS team_id, team.name AS team_name, player.id AS player_id, player.name AS player_name,
       assist.id AS assist_player_id, type, detail
FROM event_feed
