-- League table per season over finished matches with both scores.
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
played AS (SELECT * FROM latest WHERE status = 'FT' AND league_id IS NOT NULL AND season IS NOT NULL
             AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL),
sides AS (
    SELECT league_id, season, home_team_id AS team_id, home_goals AS gf, away_goals AS ga FROM played
    UNION ALL
    SELECT league_id, season, away_team_id, away_goals, home_goals FROM played
),
totals AS (
    SELECT league_id, season, team_id, count(*) AS played, CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
           CAST(sum(gf - ga) AS BIGINT) AS goal_diff, CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS points
    FROM sides GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY league_id, season ORDER BY points DESC, goal_diff DESC) AS INTEGER) AS rank FROM totals
