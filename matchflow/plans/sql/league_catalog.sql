-- League catalog: newest landing per league, cleaned country, type and sorted season years.
WITH latest AS (
    SELECT * FROM league_feed
    QUALIFY row_number() OVER (PARTITION BY league.id ORDER BY batch DESC, landed_at DESC) = 1
)
SELECT league.id AS league_id,
       league.name AS league_name,
       coalesce(nullif(country.name, ''), 'World') AS country,
       coalesce(league.type, '') AS league_type,
       coalesce(list_sort(list_distinct(list_filter(list_transform(seasons, lambda s: s.year), lambda y: y IS NOT NULL))),
                CAST([] AS INTEGER[])) AS seasons
FROM latest
