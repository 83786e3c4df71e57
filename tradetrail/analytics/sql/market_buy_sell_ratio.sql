WITH market AS (
    SELECT (acceptance_datetime AT TIME ZONE 'UTC')::DATE AS report_date, trade_type
    FROM filing_transactions
    WHERE trade_type IN ('P', 'S')
),
calendar AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
               AS report_date
    FROM market
),
daily AS (
    SELECT report_date, count(*) FILTER (trade_type = 'P') AS n_buys,
           count(*) FILTER (trade_type = 'S') AS n_sells
    FROM calendar LEFT JOIN market USING (report_date)
    GROUP BY report_date
)
SELECT *, (sum(n_buys) OVER recent)::BIGINT AS buys_30d, (sum(n_sells) OVER recent)::BIGINT AS sells_30d,
       buys_30d / nullif(sells_30d, 0) AS ratio
FROM daily
WINDOW recent AS (ORDER BY report_date ROWS 29 PRECEDING)
