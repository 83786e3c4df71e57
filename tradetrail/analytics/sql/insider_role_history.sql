WITH observed AS (
    SELECT insider_name, upper(ticker) AS symbol, acceptance_datetime AS valid_from,
           struct_pack(title, is_officer, is_dir, is_10_percent_owner) AS held
    FROM filing_transactions
    QUALIFY id = max(id) OVER (PARTITION BY insider_name, upper(ticker), acceptance_datetime)
),
changes AS (
    SELECT * FROM observed
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY insider_name, symbol ORDER BY valid_from)
)
SELECT insider_name, symbol, valid_from,
       lead(valid_from) OVER (PARTITION BY insider_name, symbol ORDER BY valid_from) AS valid_to, held.*
FROM changes
