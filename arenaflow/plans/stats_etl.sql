-- stats_etl: reference result in DuckDB SQL over the raw tables.
WITH clean AS (
    SELECT *
    FROM lake_rows
    WHERE match_id IS NOT NULL AND summoner_name IS NOT NULL AND champion_name IS NOT NULL
      AND coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false)
),
features AS (
    SELECT *,
        CASE WHEN deaths = 0 THEN CAST(kills + assists AS DOUBLE) ELSE CAST(round(CAST(CAST(((kills + assists) / deaths) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS kda_calculated,
        CAST(round(CAST(CAST((gold_earned / nullif(match_duration / 60, 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS gold_per_minute,
        CAST(round(CAST(CAST((total_damage / nullif(match_duration / 60, 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS damage_per_minute,
        CAST(round(CAST(CAST((cs / nullif(match_duration / 60, 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS cs_per_minute
    FROM clean WHERE ingest_date = (SELECT max(ingest_date) FROM lake_rows)
),
timed AS (
    SELECT *, CASE WHEN match_timestamp > 1000000000000 THEN match_timestamp ELSE match_timestamp * 1000 END AS t FROM features
),
rows AS (
    SELECT match_date, match_id, summoner_name AS participant_id, match_timestamp, match_duration, summoner_name,
        champion_name, position, team_id, win, kills, deaths, assists, kda, kda_calculated, gold_earned,
        gold_per_minute, total_damage, damage_per_minute, cs, cs_per_minute, vision_score,
        CAST(round(CAST(CAST(((kills + assists) / 10.0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS kill_participation,
        CAST((floor(t / 3600000) % 24 + 24) % 24 AS INTEGER) AS match_hour,
        CAST(((floor(t / 86400000) + 4) % 7 + 7) % 7 + 1 AS INTEGER) AS match_day_of_week,
        coalesce(CAST(((floor(t / 86400000) + 4) % 7 + 7) % 7 + 1 AS INTEGER) IN (1, 7), false) AS is_weekend,
        kafka_offset, kafka_partition
    FROM timed
)
SELECT * FROM rows
QUALIFY row_number() OVER (PARTITION BY match_date, match_id, participant_id ORDER BY match_timestamp DESC NULLS LAST, match_duration DESC NULLS LAST, summoner_name DESC NULLS LAST, champion_name DESC NULLS LAST, position DESC NULLS LAST, team_id DESC NULLS LAST, win DESC NULLS LAST, kills DESC NULLS LAST, deaths DESC NULLS LAST, assists DESC NULLS LAST, kda DESC NULLS LAST, kda_calculated DESC NULLS LAST, gold_earned DESC NULLS LAST, gold_per_minute DESC NULLS LAST, total_damage DESC NULLS LAST, damage_per_minute DESC NULLS LAST, cs DESC NULLS LAST, cs_per_minute DESC NULLS LAST, vision_score DESC NULLS LAST, kill_participation DESC NULLS LAST, match_hour DESC NULLS LAST, match_day_of_week DESC NULLS LAST, is_weekend DESC NULLS LAST, kafka_offset DESC NULLS LAST, kafka_partition DESC NULLS LAST) = 1
