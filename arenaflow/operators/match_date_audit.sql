-- match_date_audit: reference result in DuckDB SQL over the raw tables.
WITH audited AS (
    SELECT match_id, match_timestamp, match_date,
        CAST(make_timestamp(CAST((CASE WHEN match_timestamp > 1000000000000 THEN match_timestamp ELSE match_timestamp * 1000 END) AS BIGINT) * 1000) AS DATE) AS derived_date
    FROM lake_rows
)
SELECT match_id, match_timestamp, match_date AS stored_date, any_value(derived_date) AS derived_date, count(*) AS rows
FROM audited
WHERE match_date IS DISTINCT FROM derived_date
GROUP BY match_id, match_timestamp, match_date
