SELECT id, accession_number, insider_name, trade_date,
       (acceptance_datetime AT TIME ZONE 'America/New_York')::DATE AS filed_date,
       len(list_filter(generate_series(trade_date + 1, filed_date, INTERVAL 1 DAY),
                       lambda d: isodow(d) <= 5))::INTEGER AS n_weekdays
FROM filing_transactions
WHERE n_weekdays > 2
