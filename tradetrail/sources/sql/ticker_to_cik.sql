-- uses: directory_lookups
SELECT id, ticker, lookup_value AS cik
FROM filing_transactions
LEFT JOIN (FROM directory_lookups WHERE direction = 'ticker_to_cik') ON lookup_key = upper(ticker)
