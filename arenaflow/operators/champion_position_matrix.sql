-- champion_position_matrix: reference result in DuckDB SQL over the raw tables.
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
cells AS (
    SELECT champion_name, position, count(*) AS games,
        CAST(round(CAST(CAST((CAST(sum(CAST(win AS INTEGER)) AS DOUBLE) * 100.0 / nullif(count(win), 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS win_rate
    FROM distinct_clean
    GROUP BY champion_name, position
)
SELECT champion_name, position, games,
    CAST(round(CAST(CAST((games * 100.0 / sum(games) OVER (PARTITION BY champion_name)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS share, win_rate
FROM cells
