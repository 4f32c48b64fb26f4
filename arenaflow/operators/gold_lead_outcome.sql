-- gold_lead_outcome: reference result in DuckDB SQL over the raw tables.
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
per_match AS (
    SELECT match_id,
        CAST(coalesce(sum(gold_earned) FILTER (WHERE team_id = 100), 0) AS BIGINT) AS blue,
        CAST(coalesce(sum(gold_earned) FILTER (WHERE team_id = 200), 0) AS BIGINT) AS red,
        count(*) FILTER (WHERE team_id = 100) AS blue_rows, count(*) FILTER (WHERE team_id = 200) AS red_rows,
        coalesce(bool_or(team_id = 100 AND win), false) AS blue_won
    FROM distinct_clean
    GROUP BY match_id
)
SELECT CAST(least((10 * blue) // (blue + red), 9) * 10 AS INTEGER) AS bucket, count(*) AS matches,
    count(*) FILTER (WHERE blue_won) AS blue_wins, CAST(round(CAST(CAST(((count(*) FILTER (WHERE blue_won)) * 100.0 / nullif(count(*), 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS blue_win_rate
FROM per_match
WHERE blue_rows > 0 AND red_rows > 0 AND blue + red > 0
GROUP BY 1
