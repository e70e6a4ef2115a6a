-- Home team's mean points over all earlier gold meetings with the same opponent, either venue.
WITH flat AS (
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
),
gold AS (SELECT * FROM matches WHERE kickoff_utc IS NOT NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL),
team_matches AS (
    SELECT match_id, kickoff_utc, home_team_id AS team_id, away_team_id AS opponent_id, 1 AS is_home,
           home_goals AS goals_for, away_goals AS goals_against,
           CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END AS points
    FROM gold
    UNION ALL
    SELECT match_id, kickoff_utc, away_team_id, home_team_id, 0, away_goals, home_goals,
           CASE WHEN away_goals > home_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END
    FROM gold
),
prior AS (
    SELECT match_id, is_home,
           avg(points) OVER (PARTITION BY team_id, opponent_id ORDER BY kickoff_utc, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ppg
    FROM team_matches
)
SELECT match_id, ppg AS h2h_home_ppg FROM prior WHERE is_home = 1
