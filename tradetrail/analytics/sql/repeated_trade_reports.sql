SELECT id, accession_number, first(id) OVER alike AS original_id,
       first(accession_number) OVER alike AS original_accession
FROM filing_transactions
WHERE trade_date IS NOT NULL AND qty != 0
WINDOW alike AS (
    PARTITION BY upper(ticker), insider_name, trade_date, x, trade_type, qty, price
    ORDER BY acceptance_datetime, id
)
QUALIFY accession_number != original_accession
