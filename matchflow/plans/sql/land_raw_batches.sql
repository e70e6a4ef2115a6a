-- Manifest rows of landing every complete, error-free request as batch 1, '/' in endpoints as '_'.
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
record_counts AS (
    SELECT p.endpoint, p.request_key, sum(len(p.response)) AS n
    FROM pages p JOIN requests USING (endpoint, request_key)
    GROUP BY p.endpoint, p.request_key
)
SELECT replace(endpoint, '/', '_') AS endpoint, request_key, CAST(1 AS BIGINT) AS batch, CAST(n AS BIGINT) AS rows
FROM record_counts
