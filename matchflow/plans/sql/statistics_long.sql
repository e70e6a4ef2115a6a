-- One row per list element of the newest statistics record per (match, team), names snake-cased and values parsed.
WITH latest AS (
    SELECT * FROM stat_feed
    QUALIFY row_number() OVER (PARTITION BY fixture_id, team.id ORDER BY batch DESC, landed_at DESC) = 1
),
elements AS (
    SELECT fixture_id AS match_id, team.id AS team_id, team.name AS team_name,
           CAST(g.i - 1 AS INTEGER) AS pos, statistics[g.i] AS s
    FROM latest, LATERAL (SELECT unnest(range(1, len(statistics) + 1)) AS i) g
),
cleaned AS (
    SELECT match_id, team_id, team_name, pos,
           regexp_replace(regexp_replace(lower(s.type), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS name,
           regexp_replace(trim(s.value, E' \t\n\r\x0B\x0C'), '%$', '') AS bare
    FROM elements
)
SELECT match_id, team_id, team_name, pos, name,
       CASE
           WHEN contains(bare, '.') AND regexp_full_match(bare, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN CAST(bare AS DOUBLE)
           WHEN NOT contains(bare, '.') AND regexp_full_match(bare, '[+-]?[0-9]+') THEN CAST(bare AS DOUBLE)
       END AS value
FROM cleaned
