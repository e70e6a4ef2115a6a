-- How matches ended by minute and lead, for matches whose goal events add up to the final score.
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
played AS (SELECT * FROM latest WHERE status = 'FT' AND match_id IN (SELECT fixture_id FROM event_feed)),
goals AS (
    SELECT match_id, time.elapsed AS minute,
           count(*) FILTER (WHERE team.id = home_team_id) AS home, count(*) FILTER (WHERE team.id IS DISTINCT FROM home_team_id) AS away
    FROM newest JOIN played ON match_id = fixture_id
    WHERE type = 'Goal' AND detail IS DISTINCT FROM 'Missed Penalty' AND time.elapsed >= 0 AND team.id IN (home_team_id, away_team_id)
    GROUP BY ALL
    UNION ALL
    SELECT match_id, -1, 0, 0 FROM played
),
states AS (
    SELECT match_id, CAST(row_number() OVER w - 1 AS INTEGER) AS state, greatest(minute, 0) AS from_minute,
           coalesce(lead(minute) OVER w, greatest(minute, 90)) AS to_minute,
           CAST(sum(home) OVER w AS BIGINT) AS home_goals, CAST(sum(away) OVER w AS BIGINT) AS away_goals
    FROM goals WINDOW w AS (PARTITION BY match_id ORDER BY minute)
),
complete AS (
    SELECT p.match_id, p.home_goals, p.away_goals FROM played p JOIN states s USING (match_id, home_goals, away_goals)
    WHERE s.state = (SELECT max(state) FROM states l WHERE l.match_id = p.match_id)
),
leads AS (
    SELECT m.minute, c.home_goals - c.away_goals AS final, CAST(sum(g.home - g.away) AS BIGINT) AS lead
    FROM (SELECT CAST(range AS INTEGER) AS minute FROM range(91)) m CROSS JOIN complete c JOIN goals g ON g.match_id = c.match_id AND g.minute <= m.minute
    GROUP BY m.minute, c.match_id, c.home_goals, c.away_goals
)
SELECT minute, lead, count(*) AS matches, count(*) FILTER (WHERE final > 0) AS home_wins, count(*) FILTER (WHERE final = 0) AS draws,
       count(*) FILTER (WHERE final < 0) AS away_wins
FROM leads GROUP BY minute, lead
