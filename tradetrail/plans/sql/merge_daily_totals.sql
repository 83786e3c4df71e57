SELECT upper(ticker) AS symbol, trade_date, count(*) AS n_rows,
       coalesce(sum(qty) FILTER (qty > 0), 0)::BIGINT AS shares_acquired,
       coalesce(sum(-qty) FILTER (qty < 0), 0)::BIGINT AS shares_disposed,
       coalesce(sum(value), 0)::DECIMAL(28, 2) AS net_value,
       max(created_at) AS last_created_at
FROM filing_transactions
WHERE trade_date IS NOT NULL
GROUP BY symbol, trade_date
