-- Fixture records of assembled 'fixtures' requests, parsed from their JSON text.
WITH pages AS (SELECT DISTINCT endpoint, request_key, page, fetched_at, errors, paging.current AS cur, paging.total AS total, response FROM api_pages),
requests AS (
    SELECT endpoint, request_key
    FROM pages
    GROUP BY endpoint, request_key
    HAVING max(CASE WHEN errors IS NOT NULL AND errors NOT IN ('[]', '{}') THEN 1 ELSE 0 END) = 0
       AND min(page) = 1
       AND max(page) = max(coalesce(total, 1))
       AND count(DISTINCT page) = max(coalesce(total, 1))
),
records AS (
    SELECT p.endpoint, p.request_key, p.page, r.i, p.response[r.i] AS record
    FROM pages p
    JOIN requests USING (endpoint, request_key),
    LATERAL (SELECT unnest(range(1, len(p.response) + 1)) AS i) r
),
assembled AS (
    SELECT endpoint, request_key,
           CAST(row_number() OVER (PARTITION BY endpoint, request_key ORDER BY page, i) - 1 AS INTEGER) AS pos, record
    FROM records
)
SELECT request_key, pos,
       CAST(json_extract(record, '$.fixture.id') AS BIGINT) AS match_id,
       json_extract_string(record, '$.fixture.date') AS kickoff_text,
       json_extract_string(record, '$.fixture.referee') AS referee,
       json_extract_string(record, '$.fixture.status.short') AS status,
       CAST(json_extract(record, '$.league.id') AS BIGINT) AS league_id,
       CAST(json_extract(record, '$.league.season') AS BIGINT) AS season,
       CAST(json_extract(record, '$.teams.home.id') AS BIGINT) AS home_team_id,
       json_extract_string(record, '$.teams.home.name') AS home_team,
       CAST(json_extract(record, '$.teams.away.id') AS BIGINT) AS away_team_id,
       json_extract_string(record, '$.teams.away.name') AS away_team,
       CAST(json_extract(record, '$.goals.home') AS BIGINT) AS home_goals,
       CAST(json_extract(record, '$.goals.away') AS BIGINT) AS away_goals
FROM assembled
WHERE endpoint = 'fixtures'
