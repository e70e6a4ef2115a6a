-- Every landed fixture row, flattened, repeats kept.
SELECT batch, landed_at, fixture.id AS match_id, fixture.date AS kickoff_text,
       fixture.referee AS referee, fixture.status.short AS status,
       league.id AS league_id, league.season AS season,
       teams.home.id AS home_team_id, teams.home.name AS home_team,
       teams.away.id AS away_team_id, teams.away.name AS away_team,
       goals.home AS home_goals, goals.away AS away_goals
FROM fixture_feed
