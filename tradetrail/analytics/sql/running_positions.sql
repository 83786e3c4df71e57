SELECT *, max(running_qty) OVER (PARTITION BY insider_name, symbol ORDER BY trade_date) AS peak_qty
FROM (
    SELECT insider_name, upper(ticker) AS symbol, trade_date, sum(qty)::BIGINT AS net_qty,
           (sum(sum(qty)) OVER (PARTITION BY insider_name, upper(ticker) ORDER BY trade_date))::BIGINT
               AS running_qty
    FROM filing_transactions
    WHERE trade_date IS NOT NULL AND qty IS NOT NULL
    GROUP BY insider_name, upper(ticker), trade_date
)
