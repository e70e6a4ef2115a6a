-- Gold matches with statistics: prior referee (20) and team (5) means of match-total cards, label total_cards.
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
stat_latest AS (
    SELECT * FROM stat_feed
    QUALIFY row_number() OVER (PARTITION BY fixture_id, team.id ORDER BY batch DESC, landed_at DESC) = 1
),
stat_elements AS (
    SELECT fixture_id AS match_id, team.id AS team_id, g.i AS pos,
           regexp_replace(regexp_replace(lower(statistics[g.i].type), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS name,
           CASE WHEN contains(regexp_replace(trim(statistics[g.i].value, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(statistics[g.i].value, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(trim(statistics[g.i].value, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE)
                WHEN NOT contains(regexp_replace(trim(statistics[g.i].value, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(statistics[g.i].value, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?[0-9]+') THEN CAST(regexp_replace(trim(statistics[g.i].value, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE) END AS value
    FROM stat_latest, LATERAL (SELECT unnest(range(1, len(statistics) + 1)) AS i) g
),
stat_last AS (
    SELECT * FROM stat_elements
    QUALIFY row_number() OVER (PARTITION BY match_id, team_id, name ORDER BY pos DESC) = 1
),
stats AS (
    SELECT r.fixture_id AS match_id, r.team.id AS team_id, r.team.name AS team_name,
           max(CASE WHEN l.name = 'yellow_cards' THEN l.value END) AS yellow_cards,
           max(CASE WHEN l.name = 'red_cards' THEN l.value END) AS red_cards,
           max(CASE WHEN l.name = 'corner_kicks' THEN l.value END) AS corner_kicks,
           max(CASE WHEN l.name = 'total_shots' THEN l.value END) AS total_shots,
           max(CASE WHEN l.name = 'fouls' THEN l.value END) AS fouls,
           max(CASE WHEN l.name = 'shots_on_goal' THEN l.value END) AS shots_on_goal,
           max(CASE WHEN l.name = 'ball_possession' THEN l.value END) AS ball_possession
    FROM stat_latest r LEFT JOIN stat_last l ON l.match_id = r.fixture_id AND l.team_id = r.team.id
    GROUP BY ALL
),
match_cards AS (
    SELECT m.match_id, CAST(sum(coalesce(s.yellow_cards, 0) + coalesce(s.red_cards, 0)) AS BIGINT) AS total_cards
    FROM matches m JOIN stats s ON s.match_id = m.match_id
    GROUP BY m.match_id
),
rows AS (
    SELECT m.match_id, m.kickoff_utc, m.referee, m.home_team_id, m.away_team_id, c.total_cards
    FROM matches m JOIN match_cards c USING (match_id)
    WHERE m.kickoff_utc IS NOT NULL AND m.home_goals IS NOT NULL AND m.away_goals IS NOT NULL
),
ref AS (
    SELECT match_id, CASE WHEN referee IS NOT NULL AND referee <> '' THEN
        avg(total_cards) OVER (PARTITION BY referee ORDER BY kickoff_utc, match_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS ref_avg_cards
    FROM rows
),
team_rows AS (
    SELECT match_id, kickoff_utc, home_team_id AS team_id, 1 AS is_home, total_cards FROM rows
    UNION ALL
    SELECT match_id, kickoff_utc, away_team_id, 0, total_cards FROM rows
),
team_prior AS (
    SELECT match_id, is_home, avg(total_cards) OVER (PARTITION BY team_id ORDER BY kickoff_utc, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS prior FROM team_rows
),
teams AS (
    SELECT match_id, max(CASE WHEN is_home = 1 THEN prior END) AS home_avg_cards, max(CASE WHEN is_home = 0 THEN prior END) AS away_avg_cards
    FROM team_prior GROUP BY match_id
)
SELECT r.match_id, r.kickoff_utc, r.referee, ref.ref_avg_cards, t.home_avg_cards, t.away_avg_cards, r.total_cards
FROM rows r JOIN ref USING (match_id) JOIN teams t USING (match_id)
