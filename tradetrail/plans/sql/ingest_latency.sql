WITH latencies AS (
    SELECT date_trunc('month', min(acceptance_datetime) AT TIME ZONE 'UTC')::DATE AS month_start,
           floor((epoch_us(processed_at) - epoch_us(min(acceptance_datetime))) / 1e6)::BIGINT AS wait
    FROM filing_transactions JOIN processed_filings USING (accession_number)
    GROUP BY accession_number, processed_at
)
SELECT month_start, count(*) AS n_filings, count(*) FILTER (wait > 86400) AS n_over_day,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(wait) AS max_seconds
FROM latencies
GROUP BY month_start
