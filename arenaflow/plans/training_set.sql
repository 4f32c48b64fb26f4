-- training_set: reference result in DuckDB SQL over the raw tables.
WITH clean AS (
    SELECT *
    FROM lake_rows
    WHERE match_id IS NOT NULL AND summoner_name IS NOT NULL AND champion_name IS NOT NULL
      AND coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false)
)
SELECT kills, deaths, assists, gold_earned, CASE WHEN win THEN 1.0 ELSE 0.0 END AS label
FROM clean
WHERE win IS NOT NULL
