-- Raw statistics and player rows that cannot be used, with the first reason that applies.
WITH known AS (SELECT DISTINCT fixture.id AS fixture_id FROM fixture_feed),
detail AS (
    SELECT 'stat_feed' AS source, fixture_id, batch, team.id AS team_id, len(statistics) AS n FROM stat_feed
    UNION ALL
    SELECT 'player_feed', fixture_id, batch, team.id, len(players) FROM player_feed
)
SELECT d.source, d.fixture_id, d.batch,
       CASE WHEN k.fixture_id IS NULL THEN 'unknown_fixture' WHEN d.team_id IS NULL THEN 'no_team' ELSE 'empty' END AS reason
FROM detail d LEFT JOIN known k ON k.fixture_id = d.fixture_id
WHERE k.fixture_id IS NULL OR d.team_id IS NULL OR coalesce(d.n, 0) = 0
