-- Whole cents and integer division keep the mean exact.
SELECT symbol, trade_date, x, trade_type, n_rows, net_qty,
       (((2 * cents + weight) // (2 * weight))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS avg_price
FROM (
    SELECT upper(ticker) AS symbol, trade_date, x, trade_type,
           count(*) AS n_rows, sum(qty)::BIGINT AS net_qty,
           abs(if(sum(qty) = 0, sum((price * 100)::HUGEINT), sum((price * 100)::HUGEINT * qty))) AS cents,
           abs(if(sum(qty) = 0, count(*), sum(qty))) AS weight
    FROM filing_transactions
    WHERE trade_date IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
    GROUP BY symbol, trade_date, x, trade_type
)
