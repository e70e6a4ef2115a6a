-- Competition type per league from keywords in its lower-cased name; tournaments are played at neutral venues.
WITH latest AS (
    SELECT * FROM league_feed
    QUALIFY row_number() OVER (PARTITION BY league.id ORDER BY batch DESC, landed_at DESC) = 1
),
typed AS (
    SELECT league.id AS league_id, league.name AS league_name,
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
    FROM latest
)
SELECT league_id, league_name, competition_type, competition_type = 'tournament' AS is_neutral FROM typed
