-- player_champion_mastery: reference result in DuckDB SQL over the raw tables.
WITH clean AS (
    SELECT *
    FROM lake_rows
    WHERE match_id IS NOT NULL AND summoner_name IS NOT NULL AND champion_name IS NOT NULL
      AND coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false)
),
distinct_clean AS (
    SELECT DISTINCT match_id, match_timestamp, match_duration, summoner_name, champion_name, position, team_id,
        win, kills, deaths, assists, kda, gold_earned, total_damage, cs, vision_score, match_date
    FROM clean
),
agg AS (
    SELECT summoner_name, champion_name, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
        CAST(round(CAST(CAST((CAST(sum(CAST(win AS INTEGER)) AS DOUBLE) * 100.0 / nullif(count(win), 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS win_rate,
        CAST(sign(sum(CAST(round(CAST(round(CAST(CAST((CASE WHEN deaths = 0 THEN CAST(kills + assists AS DOUBLE) ELSE (kills + assists) / deaths END) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) * 1000000.0) AS BIGINT))) * ((abs(sum(CAST(round(CAST(round(CAST(CAST((CASE WHEN deaths = 0 THEN CAST(kills + assists AS DOUBLE) ELSE (kills + assists) / deaths END) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) * 1000000.0) AS BIGINT))) * 2 + count(CASE WHEN deaths = 0 THEN CAST(kills + assists AS DOUBLE) ELSE (kills + assists) / deaths END) * 10000) // (count(CASE WHEN deaths = 0 THEN CAST(kills + assists AS DOUBLE) ELSE (kills + assists) / deaths END) * 20000)) AS DOUBLE) / 100.0 AS avg_kda
    FROM distinct_clean
    GROUP BY summoner_name, champion_name
)
SELECT *, CAST(row_number() OVER (PARTITION BY summoner_name
                                  ORDER BY games DESC, win_rate DESC NULLS LAST, champion_name) AS INTEGER) AS rank
FROM agg
