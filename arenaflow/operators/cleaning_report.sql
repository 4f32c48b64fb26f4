-- cleaning_report: reference result in DuckDB SQL over the raw tables.
SELECT ingest_date, count(*) AS rows_read,
    count(*) FILTER (WHERE match_id IS NULL OR summoner_name IS NULL OR champion_name IS NULL) AS removed_null_key,
    count(*) FILTER (WHERE NOT (match_id IS NULL OR summoner_name IS NULL OR champion_name IS NULL)
             AND NOT coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false))
        AS removed_invalid,
    count(*) FILTER (WHERE match_id IS NULL OR summoner_name IS NULL OR champion_name IS NULL
             OR NOT coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false))
        AS rows_removed,
    count(*) FILTER (WHERE NOT (match_id IS NULL OR summoner_name IS NULL OR champion_name IS NULL)
             AND coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false))
        AS rows_kept
FROM lake_rows
GROUP BY ingest_date
