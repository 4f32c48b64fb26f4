-- consumer_lag: reference result in DuckDB SQL over the raw tables.
WITH latest AS (
    SELECT group_id, topic, "partition", committed_offset
    FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) = 1
),
ends AS (
    SELECT topic, "partition", max("offset") + 1 AS log_end_offset
    FROM match_messages
    GROUP BY topic, "partition"
)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, e.log_end_offset,
    e.log_end_offset - l.committed_offset AS lag
FROM latest AS l
LEFT JOIN ends AS e ON e.topic = l.topic AND e."partition" = l."partition"
