-- extended_features: reference result in DuckDB SQL over the raw tables.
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
features AS (
    SELECT *,
        CASE WHEN deaths = 0 THEN CAST(kills + assists AS DOUBLE) ELSE CAST(round(CAST(CAST(((kills + assists) / deaths) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS kda_calculated,
        CAST(round(CAST(CAST((gold_earned / nullif(match_duration / 60, 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS gold_per_minute,
        CAST(round(CAST(CAST((total_damage / nullif(match_duration / 60, 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS damage_per_minute,
        CAST(round(CAST(CAST((cs / nullif(match_duration / 60, 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS cs_per_minute
    FROM distinct_clean WHERE win IS NOT NULL
),
timed AS (
    SELECT *, CASE WHEN match_timestamp > 1000000000000 THEN match_timestamp ELSE match_timestamp * 1000 END AS t FROM features
)
SELECT match_id, summoner_name,
    CAST(dense_rank() OVER (ORDER BY champion_name) - 1 AS INTEGER) AS champion_id,
    CAST(CASE WHEN position IS NOT NULL THEN dense_rank() OVER (PARTITION BY position IS NULL ORDER BY position) - 1 END AS INTEGER) AS role_encoded,
    coalesce(avg(kills) OVER w, 0.0) AS avg_kills,
    coalesce(avg(deaths) OVER w, 0.0) AS avg_deaths,
    coalesce(avg(assists) OVER w, 0.0) AS avg_assists,
    gold_per_minute, damage_per_minute, cs_per_minute, vision_score,
    CASE WHEN win THEN 1.0 ELSE 0.0 END AS label
FROM timed
WINDOW w AS (PARTITION BY summoner_name ORDER BY t NULLS FIRST, match_id NULLS FIRST
             GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
