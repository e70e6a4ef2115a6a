-- Distinct landed fixture ids, any status.
SELECT DISTINCT fixture.id AS match_id FROM fixture_feed
