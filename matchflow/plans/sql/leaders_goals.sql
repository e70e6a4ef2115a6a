-- Top fifteen players by total goals.
WITH player_latest AS (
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
per_player AS (
    SELECT player_id, min(player_name) AS player_name, sum(goals_total) AS total
    FROM players WHERE player_id <> 0 GROUP BY player_id
)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, player_id) AS INTEGER) AS rank, player_id, player_name, total
FROM per_player
ORDER BY rank LIMIT 15
