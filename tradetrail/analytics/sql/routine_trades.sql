WITH market AS (
    SELECT id, insider_name, upper(ticker) AS symbol, year(trade_date) AS y, month(trade_date) AS m
    FROM filing_transactions
    WHERE trade_type IN ('P', 'S') AND trade_date IS NOT NULL
)
SELECT t.id,
       CASE WHEN count(DISTINCT h.y) FILTER (h.m = t.m) = 2 THEN 'routine'
            WHEN count(DISTINCT h.y) = 2 THEN 'opportunistic'
            ELSE 'unknown' END AS "pattern"
FROM market t
LEFT JOIN (SELECT DISTINCT * EXCLUDE (id) FROM market) h
       ON h.insider_name = t.insider_name AND h.symbol = t.symbol AND h.y BETWEEN t.y - 2 AND t.y - 1
GROUP BY t.id
