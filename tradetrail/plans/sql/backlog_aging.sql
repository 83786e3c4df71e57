SELECT status, age_weeks, count(*) AS n_filings, count(DISTINCT cik) AS n_ciks,
       min(acceptance_datetime) AS oldest_acceptance,
       (sum(count(*)) OVER (PARTITION BY status ORDER BY age_weeks DESC))::BIGINT AS n_this_old
FROM (
    SELECT *, floor((epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch_us(created_at))
                    / (168 * 3600 * 1e6))::INTEGER AS age_weeks
    FROM to_process
)
GROUP BY status, age_weeks
