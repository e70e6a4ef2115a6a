-- Detail requests not yet in the manifest, in target order, cut at the budget of 7000.
WITH leagues AS (
    SELECT * FROM league_feed
    QUALIFY row_number() OVER (PARTITION BY league.id ORDER BY batch DESC, landed_at DESC) = 1
),
catalog AS (
    SELECT league.id AS league_id, league.name AS league_name,
           coalesce(nullif(country.name, ''), 'World') AS country,
           coalesce(list_sort(list_distinct(list_filter(list_transform(seasons, lambda s: s.year), lambda y: y IS NOT NULL))),
                    CAST([] AS INTEGER[])) AS seasons,
           CASE
               WHEN lower(league.name) LIKE '%qualif%' THEN 'qualifier'
               WHEN lower(league.name) LIKE '%nations league%' THEN 'nations'
               WHEN lower(league.name) LIKE '%friendl%' THEN 'friendly'
               WHEN lower(league.name) LIKE '%world cup%' OR lower(league.name) LIKE '%euro championship%'
                 OR lower(league.name) LIKE '%copa america%' OR lower(league.name) LIKE '%copa américa%'
                 OR lower(league.name) LIKE '%africa cup%' OR lower(league.name) LIKE '%asian cup%'
                 OR lower(league.name) LIKE '%gold cup%' OR lower(league.name) LIKE '%confederations%' THEN 'tournament'
               ELSE 'league'
           END AS competition_type
    FROM leagues
),
resolved AS (
    SELECT s.spec_id, s.scope, c.league_id, c.league_name, c.seasons, c.competition_type
    FROM ingest_specs s
    LEFT JOIN catalog c
      ON ((s.match = 'exact' AND lower(c.league_name) = lower(s.name))
          OR (s.match = 'contains' AND contains(lower(c.league_name), lower(s.name))))
     AND (s.country IS NULL OR lower(c.country) = lower(s.country))
),
targets AS (
    SELECT spec_id, league_id, CAST(y AS INTEGER) AS season, league_name, competition_type <> 'friendly' AS detail
    FROM (SELECT *, unnest(seasons) AS y FROM resolved WHERE league_id IS NOT NULL)
    WHERE y BETWEEN 2018 AND 2026
),
ids AS (SELECT DISTINCT fixture.id AS match_id, league.id AS league_id, league.season AS season FROM fixture_feed),
endpoints AS (SELECT * FROM (VALUES ('fixtures_statistics', 1), ('fixtures_events', 2)) AS e(endpoint, pos)),
pairs AS (
    SELECT t.spec_id, t.league_id, t.season, i.match_id
    FROM targets t JOIN ids i ON i.league_id = t.league_id AND i.season = t.season
    WHERE t.detail
),
missing AS (
    SELECT p.*, e.endpoint, e.pos
    FROM pairs p CROSS JOIN endpoints e
    WHERE NOT EXISTS (
        SELECT 1 FROM land_manifest m WHERE m.endpoint = e.endpoint AND m.request_key = 'fixture=' || CAST(p.match_id AS VARCHAR)
    )
    QUALIFY row_number() OVER (PARTITION BY p.match_id, e.endpoint ORDER BY p.spec_id, p.league_id, p.season) = 1
),
ranked AS (
    SELECT row_number() OVER (ORDER BY spec_id, league_id, season, match_id, pos) AS rank, match_id, endpoint, league_id, season
    FROM missing
)
SELECT * FROM ranked WHERE rank <= 7000
