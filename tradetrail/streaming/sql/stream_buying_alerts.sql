-- uses: ticker_to_cik
SELECT cik, monday AT TIME ZONE 'UTC' AS window_start, count(DISTINCT insider_name) AS n_buyers,
       count(*) AS n_buys, coalesce(sum(abs(value)), 0)::DECIMAL(28, 2) AS buy_value
FROM (
    SELECT cik, insider_name, value,
           date_trunc('week', acceptance_datetime AT TIME ZONE 'UTC') - to_days(unnest([0, 7])) AS monday
    FROM filing_transactions JOIN ticker_to_cik USING (id)
    WHERE trade_type = 'P' AND cik IS NOT NULL
)
GROUP BY cik, monday
HAVING n_buyers >= 3
