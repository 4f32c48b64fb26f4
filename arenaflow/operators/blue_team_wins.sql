-- blue_team_wins: reference result in DuckDB SQL over the raw tables.
WITH msg AS (
    SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt
    FROM match_messages
    WHERE topic = 'game_matches'
),
doc AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN json_valid(txt) THEN CAST(txt AS JSON) END AS j
    FROM msg
),
roster AS (
    SELECT
        "partition" AS msg_partition, "offset" AS msg_offset, "timestamp" AS broker_ts,
        CASE WHEN json_type(j, '$.metadata.matchId') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
             THEN json_extract_string(j, '$.metadata.matchId') END AS match_id,
        CASE WHEN json_type(j, '$.info.gameCreation') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(j, '$.info.gameCreation') AS BIGINT) END AS ts,
        CASE WHEN json_type(j, '$.info.gameDuration') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(j, '$.info.gameDuration') AS INTEGER) END AS dur,
        unnest(CASE WHEN json_type(j, '$.info.participants') = 'ARRAY'
                    THEN json_extract(j, '$.info.participants[*]') END) AS p
    FROM doc
),
base AS (
    SELECT
        msg_partition, msg_offset, broker_ts, p IS NULL OR json_type(p) <> 'OBJECT' AS null_element,
        match_id, ts AS "timestamp", dur AS game_duration,
        CASE WHEN json_type(p, '$.participantId') IN ('UBIGINT', 'BIGINT')
             THEN CAST(TRY_CAST(json_extract_string(p, '$.participantId') AS INTEGER) AS VARCHAR) END AS participant_id,
        CASE WHEN json_type(p, '$.summonerName') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
             THEN json_extract_string(p, '$.summonerName') END AS summoner_name,
        CASE WHEN json_type(p, '$.championName') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
             THEN json_extract_string(p, '$.championName') END AS champion_name,
        CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END AS team_id,
        CASE WHEN json_type(p, '$.teamPosition') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
             THEN json_extract_string(p, '$.teamPosition') END AS position,
        CASE WHEN json_type(p, '$.win') = 'BOOLEAN' THEN json_extract_string(p, '$.win') = 'true' END AS win,
        CASE WHEN json_type(p, '$.kills') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(p, '$.kills') AS INTEGER) END AS kills,
        CASE WHEN json_type(p, '$.deaths') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(p, '$.deaths') AS INTEGER) END AS deaths,
        CASE WHEN json_type(p, '$.assists') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(p, '$.assists') AS INTEGER) END AS assists,
        CASE WHEN json_type(p, '$.totalDamageDealtToChampions') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(p, '$.totalDamageDealtToChampions') AS BIGINT) END AS total_damage_dealt,
        CASE WHEN json_type(p, '$.goldEarned') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(p, '$.goldEarned') AS INTEGER) END AS gold_earned,
        CASE WHEN json_type(p, '$.totalMinionsKilled') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(p, '$.totalMinionsKilled') AS INTEGER) END AS lane_minions,
        CASE WHEN json_type(p, '$.neutralMinionsKilled') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(p, '$.neutralMinionsKilled') AS INTEGER) END AS neutral_minions,
        CASE WHEN json_type(p, '$.visionScore') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(p, '$.visionScore') AS INTEGER) END AS vision_score
    FROM roster
),
live AS (
    SELECT
        msg_partition, msg_offset, broker_ts,
        match_id, "timestamp", game_duration, participant_id, summoner_name, champion_name, team_id, position, win,
        kills, deaths, assists,
        CAST(round(CAST(CAST(CASE WHEN deaths = 0 THEN CAST(kills + assists AS DOUBLE)
                                  ELSE (kills + assists) / deaths END AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS kda,
        total_damage_dealt, gold_earned, lane_minions + neutral_minions AS cs, vision_score,
        CAST(round(CAST(CAST(gold_earned / nullif(game_duration / 60, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS gold_per_minute,
        CAST(round(CAST(CAST(total_damage_dealt / nullif(game_duration / 60, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS damage_per_minute,
        CAST(round(CAST(CAST((lane_minions + neutral_minions) / nullif(game_duration / 60, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS cs_per_minute,
        CASE WHEN "timestamp" > 1000000000000 THEN "timestamp" ELSE "timestamp" * 1000 END AS event_ms
    FROM base
),
final AS (
SELECT count(*) FILTER (WHERE win AND team_id = 100) AS blue_wins, count(*) FILTER (WHERE team_id = 100) AS blue_rows,
        CAST(round(CAST(CAST(((count(*) FILTER (WHERE win AND team_id = 100)) * 100.0 / nullif(count(*) FILTER (WHERE team_id = 100), 0)) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS blue_win_pct
    FROM live
)
SELECT * FROM final
