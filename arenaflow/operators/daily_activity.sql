-- daily_activity: reference result in DuckDB SQL over the raw tables.
WITH dated AS (
    SELECT *, CAST(make_timestamp(CAST((CASE WHEN match_timestamp > 1000000000000 THEN match_timestamp ELSE match_timestamp * 1000 END) AS BIGINT) * 1000) AS DATE) AS play_date
    FROM lake_rows
    WHERE match_timestamp IS NOT NULL
)
SELECT play_date, count(*) AS rows, count(DISTINCT match_id) AS matches, count(DISTINCT summoner_name) AS players,
    count(*) FILTER (WHERE ingest_date > play_date) AS landed_late
FROM dated
GROUP BY play_date
