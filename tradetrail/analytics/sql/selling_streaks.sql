WITH sales AS (
    SELECT *, upper(ticker) AS symbol,
           trade_date - lag(trade_date) OVER (PARTITION BY insider_name, upper(ticker) ORDER BY trade_date)
               AS pause
    FROM filing_transactions
    WHERE trade_type = 'S' AND trade_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 7) OVER (PARTITION BY insider_name, symbol ORDER BY trade_date)
                  AS streak
    FROM sales
)
SELECT insider_name, symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(DISTINCT trade_date) AS n_days, count(*) AS n_sales,
       coalesce(sum(abs(qty)), 0)::BIGINT AS shares,
       coalesce(sum(abs(value)), 0)::DECIMAL(28, 2) AS proceeds
FROM numbered
GROUP BY insider_name, symbol, streak
