SELECT date_trunc('hour', acceptance_datetime AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n_refs, count(DISTINCT accession_number) AS n_filings
FROM filing_refs
GROUP BY hour_start
