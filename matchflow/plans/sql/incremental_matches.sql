-- What each landing batch changes in the table of finished matches: the newest version of a match
-- in each batch, compared with its version in the batch before.
WITH flat AS (
    SELECT batch, landed_at, fixture.id AS match_id, fixture.date AS kickoff_text,
           fixture.referee AS referee, fixture.status.short AS status,
           league.id AS league_id, league.season AS season,
           teams.home.id AS home_team_id, teams.home.name AS home_team,
           teams.away.id AS away_team_id, teams.away.name AS away_team,
           goals.home AS home_goals, goals.away AS away_goals
    FROM fixture_feed
),
newest AS (
    SELECT * FROM flat
    QUALIFY row_number() OVER (PARTITION BY match_id, batch ORDER BY landed_at DESC, kickoff_text DESC NULLS LAST, referee DESC NULLS LAST,
                 status DESC NULLS LAST, league_id DESC NULLS LAST, season DESC NULLS LAST,
                 home_team_id DESC NULLS LAST, home_team DESC NULLS LAST, away_team_id DESC NULLS LAST,
                 away_team DESC NULLS LAST, home_goals DESC NULLS LAST, away_goals DESC NULLS LAST) = 1
),
typed AS (
    SELECT batch, match_id, status = 'FT' AS finished,
       CASE WHEN regexp_full_match(kickoff_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})')
            THEN CAST(timezone('UTC', strptime(kickoff_text, '%Y-%m-%dT%H:%M:%S%z')) AS TIMESTAMP) END AS kickoff_utc,
       league_id, season, home_team_id, home_team, away_team_id, away_team,
       home_goals, away_goals, status, referee,
       CAST(CASE WHEN home_goals > away_goals THEN 0 WHEN home_goals = away_goals THEN 1 ELSE 2 END AS INTEGER) AS result_1x2
    FROM newest
),
versions AS (
    SELECT batch, match_id, home_goals, away_goals, coalesce(finished, false) AS finished,
           CASE WHEN finished THEN (kickoff_utc, league_id, season, home_team_id, home_team, away_team_id, away_team,
                                    home_goals, away_goals, referee) END AS content
    FROM typed
),
compared AS (
    SELECT *, coalesce(lag(finished) OVER w, false) AS was_finished, lag(content) OVER w AS before
    FROM versions WINDOW w AS (PARTITION BY match_id ORDER BY batch)
)
SELECT batch, match_id,
       CASE WHEN NOT was_finished THEN 'added' WHEN finished THEN 'changed' ELSE 'removed' END AS change,
       CASE WHEN finished THEN home_goals END AS home_goals, CASE WHEN finished THEN away_goals END AS away_goals
FROM compared
WHERE finished <> was_finished OR (finished AND content IS DISTINCT FROM before)
