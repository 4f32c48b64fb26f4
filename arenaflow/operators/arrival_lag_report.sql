-- arrival_lag_report: reference result in DuckDB SQL over the raw tables.
WITH msg AS (
    SELECT "timestamp", CASE WHEN json_valid(try(decode(value))) THEN CAST(try(decode(value)) AS JSON) END AS j
    FROM match_messages
    WHERE topic = 'game_matches'
),
timed AS (
    SELECT "timestamp",
        CASE WHEN json_type(j, '$.info.gameCreation') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(j, '$.info.gameCreation') AS BIGINT) END AS created,
        CASE WHEN json_type(j, '$.info.gameDuration') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(j, '$.info.gameDuration') AS INTEGER) END AS duration,
        CASE WHEN json_type(j, '$.info.participants') = 'ARRAY'
             THEN json_array_length(j, '$.info.participants') ELSE 0 END AS players
    FROM msg
),
delays AS (
    SELECT CASE WHEN created > 1000000000000 THEN created ELSE created * 1000 END AS created_ms, duration,
        epoch_us("timestamp") - (CASE WHEN created > 1000000000000 THEN created ELSE created * 1000 END
                                 + CAST(duration AS BIGINT) * 1000) * 1000 AS delay_us
    FROM timed
    WHERE players > 0 AND created IS NOT NULL AND duration IS NOT NULL
)
SELECT CAST(make_timestamp(CAST((created_ms) AS BIGINT) * 1000) AS DATE) AS play_date, count(*) AS messages, count(*) FILTER (WHERE delay_us > 600000000) AS late_10m,
    CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s,
    CAST(sum(delay_us) AS DOUBLE) / count(*) / 1000000.0 AS mean_delay_s
FROM delays
GROUP BY 1
