-- uses: ticker_to_cik
SELECT *, (buy_value - sell_value)::DECIMAL(28, 2) AS net_value
FROM (
    SELECT coalesce(cik, 'UNKNOWN') AS cik, date_trunc('month', trade_date)::DATE AS month_start,
           count(*) FILTER (trade_type = 'P') AS n_buys,
           count(*) FILTER (trade_type = 'S') AS n_sells,
           count(DISTINCT insider_name) FILTER (trade_type = 'P') AS n_buyers,
           count(DISTINCT insider_name) FILTER (trade_type = 'S') AS n_sellers,
           coalesce(sum(abs(value)) FILTER (trade_type = 'P'), 0)::DECIMAL(28, 2) AS buy_value,
           coalesce(sum(abs(value)) FILTER (trade_type = 'S'), 0)::DECIMAL(28, 2) AS sell_value
    FROM filing_transactions JOIN ticker_to_cik USING (id)
    WHERE trade_type IN ('P', 'S') AND trade_date IS NOT NULL
    GROUP BY ALL
)
