-- scoring_drift: reference result in DuckDB SQL over the raw tables.
WITH learned AS (
    UNPIVOT (
        SELECT kills, deaths, assists, gold_earned
        FROM lake_rows
        WHERE match_id IS NOT NULL AND summoner_name IS NOT NULL AND champion_name IS NOT NULL AND win IS NOT NULL
          AND coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false)
    ) ON kills, deaths, assists, gold_earned INTO NAME feature VALUE v
),
ranked AS (
    SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS place, count(*) OVER (PARTITION BY feature) AS n
    FROM learned
),
cuts AS (
    SELECT DISTINCT feature, min(v) AS cut
    FROM ranked, range(1, 10) AS tenth(i)
    WHERE place * 10 >= i * n
    GROUP BY feature, i
),
submitted AS (
    SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS submitted_on, u.feature, u.v
    FROM scoring_cases, LATERAL (
        VALUES ('kills', kills), ('deaths', deaths), ('assists', assists), ('gold_earned', gold_earned)
    ) AS u(feature, v)
),
days AS (
    SELECT submitted_on, feature, count(*) AS cases, count(*) - count(v) AS missing, count(v) AS known, avg(v) AS case_mean
    FROM submitted
    GROUP BY ALL
),
learned_bins AS (
    SELECT feature, bin, count(*) AS n
    FROM (SELECT feature, (SELECT count(*) FROM cuts c WHERE c.feature = l.feature AND c.cut < l.v) AS bin FROM learned l)
    GROUP BY ALL
),
day_bins AS (
    SELECT submitted_on, feature, bin, count(*) AS n
    FROM (
        SELECT submitted_on, feature, (SELECT count(*) FROM cuts c WHERE c.feature = s.feature AND c.cut < s.v) AS bin
        FROM submitted s
        WHERE v IS NOT NULL
    )
    GROUP BY ALL
),
totals AS (SELECT feature, count(*) AS n, avg(v) AS training_mean FROM learned GROUP BY feature),
shares AS (
    SELECT d.submitted_on, d.feature,
        coalesce(b.n / d.known, 0.0001) AS q,
        coalesce(l.n / t.n, 0.0001) AS p
    FROM days d
    JOIN totals t USING (feature)
    CROSS JOIN range(0, 10) AS bins(bin)
    LEFT JOIN day_bins b ON b.submitted_on = d.submitted_on AND b.feature = d.feature AND b.bin = bins.bin
    LEFT JOIN learned_bins l ON l.feature = d.feature AND l.bin = bins.bin
    WHERE d.known > 0
)
SELECT d.submitted_on, d.feature, d.cases, d.missing, t.training_mean, d.case_mean, s.drift
FROM days d
LEFT JOIN totals t USING (feature)
LEFT JOIN (SELECT submitted_on, feature, sum((q - p) * ln(q / p)) AS drift FROM shares GROUP BY ALL) s
    ON s.submitted_on = d.submitted_on AND s.feature = d.feature
