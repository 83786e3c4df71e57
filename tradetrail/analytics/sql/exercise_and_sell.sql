SELECT *, greatest(exercised - sold - withheld, 0) AS kept
FROM (
    SELECT insider_name, upper(ticker) AS symbol, trade_date,
           (sum(qty) FILTER (trade_type = 'M' AND qty > 0))::BIGINT AS exercised,
           coalesce(sum(-qty) FILTER (trade_type = 'S' AND qty < 0), 0)::BIGINT AS sold,
           coalesce(sum(-qty) FILTER (trade_type = 'F' AND qty < 0), 0)::BIGINT AS withheld
    FROM filing_transactions
    WHERE trade_date IS NOT NULL
    GROUP BY ALL
)
WHERE exercised > 0
