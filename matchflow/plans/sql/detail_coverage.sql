-- Distinct matches covered by each detail table, as a share of finished matches.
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
player_latest AS (
    SELECT * FROM player_feed
    QUALIFY row_number() OVER (PARTITION BY fixture_id, team.id ORDER BY batch DESC, landed_at DESC) = 1
),
player_rows AS (
    SELECT fixture_id AS match_id, team.id AS team_id, unnest(players) AS p FROM player_latest
),
player_flat AS (
    SELECT match_id, p.player.id AS player_id, team_id, p.player.name AS player_name,
           p.statistics[1].games.position AS position,
           CASE WHEN contains(regexp_replace(trim(p.statistics[1].games.minutes, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].games.minutes, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(trim(p.statistics[1].games.minutes, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE)
                WHEN NOT contains(regexp_replace(trim(p.statistics[1].games.minutes, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].games.minutes, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?[0-9]+') THEN CAST(regexp_replace(trim(p.statistics[1].games.minutes, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE) END AS minutes,
           CASE WHEN contains(regexp_replace(trim(p.statistics[1].games.rating, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].games.rating, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(trim(p.statistics[1].games.rating, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE)
                WHEN NOT contains(regexp_replace(trim(p.statistics[1].games.rating, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].games.rating, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?[0-9]+') THEN CAST(regexp_replace(trim(p.statistics[1].games.rating, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE) END AS rating,
           CASE WHEN contains(regexp_replace(trim(p.statistics[1].shots.total, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].shots.total, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(trim(p.statistics[1].shots.total, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE)
                WHEN NOT contains(regexp_replace(trim(p.statistics[1].shots.total, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].shots.total, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?[0-9]+') THEN CAST(regexp_replace(trim(p.statistics[1].shots.total, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE) END AS shots_total,
           CASE WHEN contains(regexp_replace(trim(p.statistics[1].shots.on, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].shots.on, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(trim(p.statistics[1].shots.on, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE)
                WHEN NOT contains(regexp_replace(trim(p.statistics[1].shots.on, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].shots.on, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?[0-9]+') THEN CAST(regexp_replace(trim(p.statistics[1].shots.on, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE) END AS shots_on,
           CASE WHEN contains(regexp_replace(trim(p.statistics[1].goals.total, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].goals.total, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(trim(p.statistics[1].goals.total, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE)
                WHEN NOT contains(regexp_replace(trim(p.statistics[1].goals.total, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].goals.total, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?[0-9]+') THEN CAST(regexp_replace(trim(p.statistics[1].goals.total, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE) END AS goals_total,
           CASE WHEN contains(regexp_replace(trim(p.statistics[1].goals.assists, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].goals.assists, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(trim(p.statistics[1].goals.assists, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE)
                WHEN NOT contains(regexp_replace(trim(p.statistics[1].goals.assists, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].goals.assists, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?[0-9]+') THEN CAST(regexp_replace(trim(p.statistics[1].goals.assists, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE) END AS goals_assists,
           CASE WHEN contains(regexp_replace(trim(p.statistics[1].passes.total, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].passes.total, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(trim(p.statistics[1].passes.total, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE)
                WHEN NOT contains(regexp_replace(trim(p.statistics[1].passes.total, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].passes.total, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?[0-9]+') THEN CAST(regexp_replace(trim(p.statistics[1].passes.total, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE) END AS passes_total,
           CASE WHEN contains(regexp_replace(trim(p.statistics[1].passes.accuracy, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].passes.accuracy, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(trim(p.statistics[1].passes.accuracy, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE)
                WHEN NOT contains(regexp_replace(trim(p.statistics[1].passes.accuracy, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].passes.accuracy, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?[0-9]+') THEN CAST(regexp_replace(trim(p.statistics[1].passes.accuracy, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE) END AS passes_accuracy,
           CASE WHEN contains(regexp_replace(trim(p.statistics[1].cards.yellow, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].cards.yellow, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(trim(p.statistics[1].cards.yellow, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE)
                WHEN NOT contains(regexp_replace(trim(p.statistics[1].cards.yellow, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].cards.yellow, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?[0-9]+') THEN CAST(regexp_replace(trim(p.statistics[1].cards.yellow, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE) END AS cards_yellow,
           CASE WHEN contains(regexp_replace(trim(p.statistics[1].cards.red, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].cards.red, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(trim(p.statistics[1].cards.red, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE)
                WHEN NOT contains(regexp_replace(trim(p.statistics[1].cards.red, E' \t\n\r\x0B\x0C'), '%$', ''), '.') AND regexp_full_match(regexp_replace(trim(p.statistics[1].cards.red, E' \t\n\r\x0B\x0C'), '%$', ''), '[+-]?[0-9]+') THEN CAST(regexp_replace(trim(p.statistics[1].cards.red, E' \t\n\r\x0B\x0C'), '%$', '') AS DOUBLE) END AS cards_red
    FROM player_rows
),
players AS (
    SELECT * FROM player_flat
    QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY team_id DESC NULLS LAST, player_name DESC NULLS LAST, position DESC NULLS LAST, minutes DESC NULLS LAST, rating DESC NULLS LAST, shots_total DESC NULLS LAST, shots_on DESC NULLS LAST, goals_total DESC NULLS LAST, goals_assists DESC NULLS LAST, passes_total DESC NULLS LAST, passes_accuracy DESC NULLS LAST, cards_yellow DESC NULLS LAST, cards_red DESC NULLS LAST) = 1
),
total AS (SELECT greatest(count(*), 1) AS t FROM matches),
counts AS (
    SELECT 'match_statistics' AS table_name, count(DISTINCT match_id) AS matches FROM stats
    UNION ALL
    SELECT 'match_events', count(DISTINCT fixture_id) FROM event_feed
    UNION ALL
    SELECT 'player_match_stats', count(DISTINCT match_id) FROM players
)
SELECT table_name, matches, round(100.0 * matches / t, 1) AS pct FROM counts, total
