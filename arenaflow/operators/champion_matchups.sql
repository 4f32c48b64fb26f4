-- champion_matchups: reference result in DuckDB SQL over the raw tables.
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
laned AS (
    SELECT * FROM distinct_clean
    WHERE position IS NOT NULL AND position <> '' AND champion_name IS NOT NULL AND win IS NOT NULL
)
SELECT a.champion_name, b.champion_name AS opponent_name, count(*) AS games, count(*) FILTER (WHERE a.win) AS wins,
    CAST(round(CAST(CAST(((count(*) FILTER (WHERE a.win)) * 100.0 / nullif(count(*), 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS win_rate
FROM laned AS a
JOIN laned AS b ON a.match_id = b.match_id AND a.position = b.position
    AND ((a.team_id = 100 AND b.team_id = 200) OR (a.team_id = 200 AND b.team_id = 100))
GROUP BY 1, 2
