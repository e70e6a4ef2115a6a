-- Records of complete, error-free requests in page order; identical repeated pages count once.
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
SELECT endpoint, request_key, pos, record FROM assembled
