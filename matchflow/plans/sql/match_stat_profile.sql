-- Mean cards, corners and fouls per match with statistics, and histograms of cards and corners.
WITH stat_latest AS (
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
totals AS (SELECT match_id, sum(coalesce(yellow_cards, 0) + coalesce(red_cards, 0)) AS cards,
           sum(coalesce(corner_kicks, 0)) AS corners, sum(coalesce(fouls, 0)) AS fouls
    FROM stats GROUP BY match_id
)
SELECT 'mean' AS measure, CAST(NULL AS DOUBLE) AS value, CAST(NULL AS BIGINT) AS n,
       round(avg(cards), 2) AS avg_cards, round(avg(corners), 2) AS avg_corners, round(avg(fouls), 1) AS avg_fouls
FROM totals
UNION ALL
SELECT 'cards', cards, count(*), NULL, NULL, NULL FROM totals GROUP BY cards
UNION ALL
SELECT 'corners', corners, count(*), NULL, NULL, NULL FROM totals GROUP BY corners
