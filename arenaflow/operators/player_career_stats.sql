-- player_career_stats: reference result in DuckDB SQL over the raw tables.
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
)
SELECT summoner_name, count(*) AS games, count(DISTINCT match_id) AS matches, count(*) FILTER (WHERE win) AS wins,
    CAST(round(CAST(CAST((CAST(sum(CAST(win AS INTEGER)) AS DOUBLE) * 100.0 / nullif(count(win), 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS win_rate,
    CAST(sum(kills) AS BIGINT) AS total_kills, CAST(sum(deaths) AS BIGINT) AS total_deaths,
    CAST(sum(assists) AS BIGINT) AS total_assists,
    CAST(round(CAST(CAST((CASE WHEN sum(deaths) = 0 THEN CAST(sum(kills) + sum(assists) AS DOUBLE) ELSE (sum(kills) + sum(assists)) / sum(deaths) END) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS career_kda,
    CAST(sign(sum(CAST(round(CAST(round(CAST(CAST((gold_earned / nullif(match_duration / 60, 0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) * 1000000.0) AS BIGINT))) * ((abs(sum(CAST(round(CAST(round(CAST(CAST((gold_earned / nullif(match_duration / 60, 0)) AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) * 1000000.0) AS BIGINT))) * 2 + count(gold_earned / nullif(match_duration / 60, 0)) * 10000) // (count(gold_earned / nullif(match_duration / 60, 0)) * 20000)) AS DOUBLE) / 100.0 AS avg_gpm,
    make_timestamp(CAST((min(CASE WHEN match_timestamp > 1000000000000 THEN match_timestamp ELSE match_timestamp * 1000 END)) AS BIGINT) * 1000) AS first_played,
    make_timestamp(CAST((max(CASE WHEN match_timestamp > 1000000000000 THEN match_timestamp ELSE match_timestamp * 1000 END)) AS BIGINT) * 1000) AS last_played
FROM distinct_clean
GROUP BY summoner_name
