SELECT date_trunc('month', trade_date)::DATE AS month_start, trade_type,
       (row_number() OVER (PARTITION BY month_start, trade_type ORDER BY abs(value) DESC, id))::INTEGER
           AS place,
       id, ticker, insider_name, value
FROM filing_transactions
WHERE trade_type IN ('P', 'S') AND trade_date IS NOT NULL AND value IS NOT NULL
QUALIFY place <= 10
