-- crawler_fetch_stats: reference result in DuckDB SQL over the raw tables.
SELECT region, http_status, count(*) AS fetches, count(DISTINCT match_id) AS matches,
    count(body) AS with_body
FROM api_responses
GROUP BY region, http_status
