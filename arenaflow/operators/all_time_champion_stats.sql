-- all_time_champion_stats: reference result in DuckDB SQL over the raw tables.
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
    FROM distinct_clean
)
SELECT champion_name, count(*) AS games_played,
    CAST(round(CAST(CAST((CAST(sum(CAST(win AS INTEGER)) AS DOUBLE) * 100.0 / nullif(count(win), 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS win_rate,
    CAST(round(CAST(CAST((CAST(sum(kills) AS DOUBLE) / nullif(count(kills), 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_kills, CAST(round(CAST(CAST((CAST(sum(deaths) AS DOUBLE) / nullif(count(deaths), 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_deaths, CAST(round(CAST(CAST((CAST(sum(assists) AS DOUBLE) / nullif(count(assists), 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_assists,
    CAST(round(CAST(CAST((CAST(sum(CAST(round((kda_calculated) * 100) AS BIGINT)) AS DOUBLE) / nullif(count(kda_calculated) * 100.0, 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_kda, CAST(round(CAST(CAST((CAST(sum(CAST(round((gold_per_minute) * 100) AS BIGINT)) AS DOUBLE) / nullif(count(gold_per_minute) * 100.0, 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_gpm,
    CAST(round(CAST(CAST((CAST(sum(CAST(round((damage_per_minute) * 100) AS BIGINT)) AS DOUBLE) / nullif(count(damage_per_minute) * 100.0, 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_dpm
FROM features
GROUP BY champion_name
