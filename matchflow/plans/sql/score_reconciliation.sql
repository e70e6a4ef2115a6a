-- Scores of finished matches against the goal events of the newest landing.
WITH flat AS (
    SELECT batch, landed_at, fixture.id AS match_id, fixture.date AS kickoff_text,
           fixture.referee AS referee, fixture.status.short AS status,
           league.id AS league_id, league.season AS season,
           teams.home.id AS home_team_id, teams.home.name AS home_team,
           teams.away.id AS away_team_id, teams.away.name AS away_team,
           goals.home AS home_goals, goals.away AS away_goals
    FROM fixture_feed
),
latest AS (
    SELECT * FROM flat
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY batch DESC, landed_at DESC, kickoff_text DESC NULLS LAST, referee DESC NULLS LAST,
                 status DESC NULLS LAST, league_id DESC NULLS LAST, season DESC NULLS LAST,
                 home_team_id DESC NULLS LAST, home_team DESC NULLS LAST, away_team_id DESC NULLS LAST,
                 away_team DESC NULLS LAST, home_goals DESC NULLS LAST, away_goals DESC NULLS LAST) = 1
),
newest AS (
    SELECT DISTINCT * FROM event_feed
    QUALIFY rank() OVER (PARTITION BY fixture_id ORDER BY batch DESC NULLS LAST, landed_at DESC NULLS LAST) = 1
),
goals AS (
    SELECT fixture_id AS match_id, count(*) FILTER (WHERE type = 'Goal' AND detail IS DISTINCT FROM 'Missed Penalty') AS event_goals
    FROM newest GROUP BY fixture_id
)
SELECT match_id, home_goals + away_goals AS score_goals, event_goals, event_goals - (home_goals + away_goals) AS difference
FROM latest JOIN goals USING (match_id)
WHERE status = 'FT' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
