WITH findings AS (
    SELECT accession_number, 'queued_and_processed' AS finding
    FROM to_process SEMI JOIN processed_filings USING (accession_number)
    UNION
    SELECT accession_number, 'left_claimed' FROM to_process WHERE status != 'pending'
    UNION
    SELECT accession_number, 'trades_without_ledger'
    FROM filing_transactions ANTI JOIN processed_filings USING (accession_number)
    UNION
    SELECT accession_number, 'ledger_without_trades'
    FROM processed_filings ANTI JOIN filing_transactions USING (accession_number)
)
SELECT accession_number, finding, count(id) AS n_rows
FROM findings LEFT JOIN filing_transactions USING (accession_number)
GROUP BY accession_number, finding
