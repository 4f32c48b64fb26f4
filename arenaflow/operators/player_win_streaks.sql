-- player_win_streaks: reference result in DuckDB SQL over the raw tables.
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
games AS (
    SELECT summoner_name, CASE WHEN match_timestamp > 1000000000000 THEN match_timestamp ELSE match_timestamp * 1000 END AS t, match_id, bool_or(win) AS win
    FROM distinct_clean
    WHERE win IS NOT NULL AND match_timestamp IS NOT NULL
    GROUP BY 1, 2, 3
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY summoner_name ORDER BY t, match_id)
          - row_number() OVER (PARTITION BY summoner_name, win ORDER BY t, match_id) AS island,
        row_number() OVER (PARTITION BY summoner_name ORDER BY t, match_id) AS k
    FROM games
),
runs AS (
    SELECT summoner_name, win, island, count(*) AS len, max(k) AS last_k
    FROM numbered
    GROUP BY 1, 2, 3
)
SELECT summoner_name, CAST(sum(len) AS BIGINT) AS games,
    CAST(coalesce(max(len) FILTER (WHERE win), 0) AS INTEGER) AS longest_win_streak,
    CAST(coalesce(max(len) FILTER (WHERE NOT win), 0) AS INTEGER) AS longest_loss_streak,
    CAST(arg_max(CASE WHEN win THEN len ELSE -len END, last_k) AS INTEGER) AS current_streak
FROM runs
GROUP BY summoner_name
