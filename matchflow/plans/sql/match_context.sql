-- Finished matches with scores, with league type, neutral flag, importance and home advantage.
WITH leagues AS (
    SELECT * FROM league_feed
    QUALIFY row_number() OVER (PARTITION BY league.id ORDER BY batch DESC, landed_at DESC) = 1
),
meta AS (
    SELECT league.id AS league_id,
           CASE
               WHEN lower(league.name) LIKE '%qualif%' THEN 'qualifier'
               WHEN lower(league.name) LIKE '%nations league%' THEN 'nations'
               WHEN lower(league.name) LIKE '%friendl%' THEN 'friendly'
               WHEN lower(league.name) LIKE '%world cup%' OR lower(league.name) LIKE '%euro championship%'
                 OR lower(league.name) LIKE '%copa america%' OR lower(league.name) LIKE '%copa américa%'
                 OR lower(league.name) LIKE '%africa cup%' OR lower(league.name) LIKE '%asian cup%'
                 OR lower(league.name) LIKE '%gold cup%' OR lower(league.name) LIKE '%confederations%' THEN 'tournament'
               ELSE 'league'
           END AS competition_type
    FROM leagues
),
flat AS (
    SELECT batch, landed_at, fixture.id AS match_id, fixture.date AS kickoff_text,
           fixture.referee AS referee, fixture.status.short AS status,
           league.id AS league_id, league.season AS season,
           teams.home.id AS home_team_id, teams.home.name AS home_team,
           teams.away.id AS away_team_id, teams.away.name AS away_team,
           goals.home AS home_goals, goals.away AS away_goals
    FROM fixture_feed
),
matches AS (
    SELECT match_id,
           CASE WHEN regexp_full_match(kickoff_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})')
                THEN CAST(timezone('UTC', strptime(kickoff_text, '%Y-%m-%dT%H:%M:%S%z')) AS TIMESTAMP) END AS kickoff_utc,
           league_id, season, home_team_id, home_team, away_team_id, away_team,
           home_goals, away_goals, status, referee,
           CAST(CASE WHEN home_goals > away_goals THEN 0 WHEN home_goals = away_goals THEN 1 ELSE 2 END AS INTEGER) AS result_1x2
    FROM (
        SELECT * FROM flat
        QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY batch DESC, landed_at DESC, kickoff_text DESC NULLS LAST,
                 referee DESC NULLS LAST, status DESC NULLS LAST, league_id DESC NULLS LAST, season DESC NULLS LAST,
                 home_team_id DESC NULLS LAST, home_team DESC NULLS LAST, away_team_id DESC NULLS LAST,
                 away_team DESC NULLS LAST, home_goals DESC NULLS LAST, away_goals DESC NULLS LAST) = 1
    )
    WHERE status = 'FT'
)
SELECT m.match_id, t.competition_type, coalesce(t.competition_type = 'tournament', false) AS is_neutral,
       CAST(CASE WHEN t.competition_type = 'friendly' THEN 0 WHEN t.competition_type = 'tournament' THEN 2 ELSE 1 END AS INTEGER) AS importance,
       CAST(CASE WHEN coalesce(t.competition_type = 'tournament', false) THEN 0 ELSE 65 END AS INTEGER) AS home_adv
FROM matches m LEFT JOIN meta t USING (league_id)
WHERE m.home_goals IS NOT NULL
