-- unpublished_matches: reference result in DuckDB SQL over the raw tables.
SELECT match_id, CAST(timezone('UTC', min(fetched_at)) AS TIMESTAMP) AS fetched_at, count(*) AS fetches
FROM api_responses
WHERE http_status = 200 AND body IS NOT NULL
  AND match_id NOT IN (SELECT match_id FROM published_ids)
GROUP BY match_id
