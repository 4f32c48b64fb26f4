-- objective_control: reference result in DuckDB SQL over the raw tables.
WITH msg AS (
    SELECT "partition", "offset", CASE WHEN json_valid(try(decode(value))) THEN CAST(try(decode(value)) AS JSON) END AS j
    FROM match_messages
    WHERE topic = 'game_matches'
),
matches AS (
    SELECT json_extract_string(j, '$.metadata.matchId') AS match_id,
        arg_min(json_extract(j, '$.info.teams'), ("partition", "offset")) AS teams
    FROM msg
    WHERE json_type(j, '$.metadata.matchId') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
      AND json_type(j, '$.info.teams') = 'ARRAY' AND json_array_length(j, '$.info.teams') > 0
    GROUP BY 1
),
team AS (
    SELECT match_id, unnest(json_extract(teams, '$[*]')) AS t FROM matches
),
obj AS (
    SELECT match_id,
        CASE WHEN json_type(t, '$.win') = 'BOOLEAN' THEN json_extract_string(t, '$.win') = 'true' END AS win,
        o AS objective,
        CASE WHEN json_type(t, '$.objectives.' || o || '.first') = 'BOOLEAN'
             THEN json_extract_string(t, '$.objectives.' || o || '.first') = 'true' END AS first,
        CASE WHEN json_type(t, '$.objectives.' || o || '.kills') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(t, '$.objectives.' || o || '.kills') AS INTEGER) END AS kills
    FROM team, (VALUES ('baron'), ('dragon'), ('tower')) AS objs(o)
)
SELECT objective, count(DISTINCT match_id) AS matches,
    count(*) FILTER (WHERE coalesce(first, false)) AS first_teams,
    count(*) FILTER (WHERE coalesce(first, false) AND coalesce(win, false)) AS first_wins,
    CAST(round(CAST(CAST(((count(*) FILTER (WHERE coalesce(first, false) AND coalesce(win, false))) * 100.0 / nullif(count(*) FILTER (WHERE coalesce(first, false)), 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS first_win_rate,
    CAST(sum(CASE WHEN win THEN kills END) AS DOUBLE) / nullif(count(CASE WHEN win THEN kills END), 0) AS avg_kills_winners,
    CAST(sum(CASE WHEN NOT win THEN kills END) AS DOUBLE) / nullif(count(CASE WHEN NOT win THEN kills END), 0) AS avg_kills_losers
FROM obj
GROUP BY objective
