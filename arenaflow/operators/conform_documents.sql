-- conform_documents: reference result in DuckDB SQL over the raw tables.
WITH msg AS (
    SELECT try(decode(value)) AS txt FROM match_messages WHERE topic = 'game-matches'
),
objects AS (
    SELECT CAST(txt AS JSON) AS j FROM msg WHERE json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
)
SELECT CASE WHEN json_type(j, '$."match_id"') IS NULL THEN '' WHEN json_type(j, '$."match_id"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(j, '$."match_id"') AS VARCHAR) END AS match_id,
    CASE WHEN json_type(j, '$."timestamp"') IS NULL THEN CAST(0 AS BIGINT) WHEN json_type(j, '$."timestamp"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."timestamp"') AS BIGINT) END AS "timestamp",
    CASE WHEN json_type(j, '$."game_duration"') IS NULL THEN CAST(0 AS INTEGER) WHEN json_type(j, '$."game_duration"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."game_duration"') AS INTEGER) END AS game_duration,
    CASE WHEN json_type(j, '$."participant_id"') IS NULL THEN '' WHEN json_type(j, '$."participant_id"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(j, '$."participant_id"') AS VARCHAR) END AS participant_id,
    CASE WHEN json_type(j, '$."summoner_name"') IS NULL THEN '' WHEN json_type(j, '$."summoner_name"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(j, '$."summoner_name"') AS VARCHAR) END AS summoner_name,
    CASE WHEN json_type(j, '$."champion_name"') IS NULL THEN '' WHEN json_type(j, '$."champion_name"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(j, '$."champion_name"') AS VARCHAR) END AS champion_name,
    CASE WHEN json_type(j, '$."team_id"') IS NULL THEN CAST(0 AS INTEGER) WHEN json_type(j, '$."team_id"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."team_id"') AS INTEGER) END AS team_id,
    CASE WHEN json_type(j, '$."position"') IS NULL THEN '' WHEN json_type(j, '$."position"') IN ('VARCHAR') THEN TRY_CAST(json_extract_string(j, '$."position"') AS VARCHAR) END AS position,
    CASE WHEN json_type(j, '$."win"') IS NULL THEN false WHEN json_type(j, '$."win"') IN ('BOOLEAN') THEN json_extract_string(j, '$."win"') = 'true' END AS win,
    CASE WHEN json_type(j, '$."kills"') IS NULL THEN CAST(0 AS INTEGER) WHEN json_type(j, '$."kills"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."kills"') AS INTEGER) END AS kills,
    CASE WHEN json_type(j, '$."deaths"') IS NULL THEN CAST(0 AS INTEGER) WHEN json_type(j, '$."deaths"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."deaths"') AS INTEGER) END AS deaths,
    CASE WHEN json_type(j, '$."assists"') IS NULL THEN CAST(0 AS INTEGER) WHEN json_type(j, '$."assists"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."assists"') AS INTEGER) END AS assists,
    CASE WHEN json_type(j, '$."kda"') IS NULL THEN 0.0 WHEN json_type(j, '$."kda"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."kda"') AS DOUBLE) END AS kda,
    CASE WHEN json_type(j, '$."total_damage_dealt"') IS NULL THEN CAST(0 AS BIGINT) WHEN json_type(j, '$."total_damage_dealt"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."total_damage_dealt"') AS BIGINT) END AS total_damage_dealt,
    CASE WHEN json_type(j, '$."gold_earned"') IS NULL THEN CAST(0 AS INTEGER) WHEN json_type(j, '$."gold_earned"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."gold_earned"') AS INTEGER) END AS gold_earned,
    CASE WHEN json_type(j, '$."cs"') IS NULL THEN CAST(0 AS INTEGER) WHEN json_type(j, '$."cs"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."cs"') AS INTEGER) END AS cs,
    CASE WHEN json_type(j, '$."vision_score"') IS NULL THEN CAST(0 AS INTEGER) WHEN json_type(j, '$."vision_score"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$."vision_score"') AS INTEGER) END AS vision_score,
    CASE WHEN json_type(j, '$."gold_per_minute"') IS NULL THEN 0.0 WHEN json_type(j, '$."gold_per_minute"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."gold_per_minute"') AS DOUBLE) END AS gold_per_minute,
    CASE WHEN json_type(j, '$."damage_per_minute"') IS NULL THEN 0.0 WHEN json_type(j, '$."damage_per_minute"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."damage_per_minute"') AS DOUBLE) END AS damage_per_minute,
    CASE WHEN json_type(j, '$."cs_per_minute"') IS NULL THEN 0.0 WHEN json_type(j, '$."cs_per_minute"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."cs_per_minute"') AS DOUBLE) END AS cs_per_minute
FROM objects
