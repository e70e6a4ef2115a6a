-- Row counts of the four detail and fixture feeds; the lineup feed is not among the tables.
SELECT 'fixture_feed' AS table_name, true AS "exists", count(*) AS n FROM fixture_feed
UNION ALL SELECT 'stat_feed', true, count(*) FROM stat_feed
UNION ALL SELECT 'event_feed', true, count(*) FROM event_feed
UNION ALL SELECT 'player_feed', true, count(*) FROM player_feed
UNION ALL SELECT 'lineup_feed', false, NULL
