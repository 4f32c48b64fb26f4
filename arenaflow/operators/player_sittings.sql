-- player_sittings: reference result in DuckDB SQL over the raw tables.
WITH landed AS (
    SELECT DISTINCT match_id, match_timestamp, match_duration, summoner_name, champion_name, position, team_id,
        win, kills, deaths, assists, kda, gold_earned, total_damage, cs, vision_score, match_date
    FROM lake_rows
    WHERE match_id IS NOT NULL AND summoner_name IS NOT NULL AND champion_name IS NOT NULL
      AND coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false)
),
timed AS (
    SELECT summoner_name, win, match_duration,
        CAST(match_timestamp AS HUGEINT) * CASE WHEN match_timestamp > 1000000000000 THEN 1 ELSE 1000 END AS began
    FROM landed
),
games AS (
    SELECT *, began + CAST(match_duration AS HUGEINT) * 1000 AS ended
    FROM timed
    WHERE began BETWEEN -62135596800000 AND 253402300799999
),
breaks AS (
    SELECT *, began - max(ended) OVER (
        PARTITION BY summoner_name ORDER BY began, ended ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS idle
    FROM games
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE idle IS NULL OR idle > 1800000) OVER (PARTITION BY summoner_name ORDER BY began) AS sitting
    FROM breaks
)
SELECT summoner_name,
    make_timestamp(CAST(min(began) * 1000 AS BIGINT)) AS started_at,
    make_timestamp(CAST(max(ended) * 1000 AS BIGINT)) AS ended_at,
    count(*) AS games,
    count(*) FILTER (WHERE win) AS wins,
    CAST(sum(match_duration) AS BIGINT) AS played_s
FROM numbered
GROUP BY summoner_name, sitting
