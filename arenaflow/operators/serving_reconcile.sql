-- serving_reconcile: reference result in DuckDB SQL over the raw tables.
WITH clean AS (
    SELECT *
    FROM lake_rows
    WHERE match_id IS NOT NULL AND summoner_name IS NOT NULL AND champion_name IS NOT NULL
      AND coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false)
),
lake AS (
    SELECT match_id, summoner_name, champion_name, team_id, win, kills, deaths, assists, gold_earned FROM clean
),
lake_keys AS (SELECT DISTINCT match_id, summoner_name FROM lake),
stored AS (
    SELECT match_id, summoner_name, champion_name, team_id, win, kills, deaths, assists, gold_earned
    FROM stored_performance
    WHERE match_id IN (SELECT match_id FROM lake)
)
SELECT k.match_id, k.summoner_name, 'missing' AS status
FROM lake_keys AS k
WHERE NOT EXISTS (SELECT 1 FROM stored AS s WHERE s.match_id = k.match_id AND s.summoner_name = k.summoner_name)
UNION ALL
SELECT s.match_id, s.summoner_name, 'extra' AS status
FROM stored AS s
WHERE NOT EXISTS (SELECT 1 FROM lake_keys AS k WHERE s.match_id = k.match_id AND s.summoner_name = k.summoner_name)
UNION ALL
SELECT s.match_id, s.summoner_name, 'differs' AS status
FROM stored AS s
WHERE EXISTS (SELECT 1 FROM lake_keys AS k WHERE s.match_id = k.match_id AND s.summoner_name = k.summoner_name)
  AND NOT EXISTS (
    SELECT 1 FROM lake AS l
    WHERE l.match_id = s.match_id AND l.summoner_name = s.summoner_name
      AND l.champion_name IS NOT DISTINCT FROM s.champion_name AND l.team_id IS NOT DISTINCT FROM s.team_id
      AND l.win IS NOT DISTINCT FROM s.win AND l.kills IS NOT DISTINCT FROM s.kills
      AND l.deaths IS NOT DISTINCT FROM s.deaths AND l.assists IS NOT DISTINCT FROM s.assists
      AND l.gold_earned IS NOT DISTINCT FROM s.gold_earned)
