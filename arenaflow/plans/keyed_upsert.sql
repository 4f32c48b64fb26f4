-- keyed_upsert: reference result in DuckDB SQL over the raw tables.
WITH clean AS (
    SELECT *
    FROM lake_rows
    WHERE match_id IS NOT NULL AND summoner_name IS NOT NULL AND champion_name IS NOT NULL
      AND coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false)
),
lake AS (
    SELECT match_id, summoner_name, champion_name, position, team_id, win, kills, deaths, assists, kda, gold_earned, total_damage, cs, vision_score, match_timestamp, match_duration, strftime(match_date, '%Y-%m-%d') AS match_date FROM clean
    QUALIFY row_number() OVER (PARTITION BY match_id, summoner_name ORDER BY champion_name DESC NULLS LAST, position DESC NULLS LAST, team_id DESC NULLS LAST, win DESC NULLS LAST, kills DESC NULLS LAST, deaths DESC NULLS LAST, assists DESC NULLS LAST, kda DESC NULLS LAST, gold_earned DESC NULLS LAST, total_damage DESC NULLS LAST, cs DESC NULLS LAST, vision_score DESC NULLS LAST, match_timestamp DESC NULLS LAST, match_duration DESC NULLS LAST, match_date DESC NULLS LAST) = 1
),
stored AS (
    SELECT match_id, summoner_name, champion_name, position, team_id, win, kills, deaths, assists, kda, gold_earned, CAST(total_damage AS BIGINT) AS total_damage, cs, vision_score, match_timestamp, match_duration, match_date FROM stored_performance
)
SELECT * FROM stored AS s
WHERE NOT EXISTS (SELECT 1 FROM lake AS l WHERE l.match_id = s.match_id AND l.summoner_name = s.summoner_name)
UNION ALL
SELECT * FROM lake
