-- duplicate_delivery_report: reference result in DuckDB SQL over the raw tables.
WITH msg AS (
    SELECT value, "timestamp", CASE WHEN json_valid(try(decode(value))) THEN CAST(try(decode(value)) AS JSON) END AS j
    FROM match_messages
    WHERE topic = 'game_matches'
)
SELECT json_extract_string(j, '$.metadata.matchId') AS match_id, count(*) AS deliveries,
    count(DISTINCT value) AS distinct_values,
    CAST(timezone('UTC', min("timestamp")) AS TIMESTAMP) AS first_seen,
    CAST(timezone('UTC', max("timestamp")) AS TIMESTAMP) AS last_seen
FROM msg
WHERE json_type(j, '$.metadata.matchId') = 'VARCHAR'
GROUP BY 1
HAVING count(*) >= 2
