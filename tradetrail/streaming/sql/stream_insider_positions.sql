SELECT insider_name, upper(ticker) AS symbol, count(*) AS n_rows,
       coalesce(sum(qty), 0)::BIGINT AS net_qty, max(acceptance_datetime) AS last_accepted,
       last(title ORDER BY acceptance_datetime, id) AS title
FROM filing_transactions
GROUP BY insider_name, symbol
