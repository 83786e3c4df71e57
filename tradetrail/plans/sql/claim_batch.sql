-- uses: oldest_pending
SELECT accession_number, cik, if(claimed, 'in_progress', status) AS status,
       acceptance_datetime, created_at, claimed
FROM (
    SELECT *, accession_number IN (SELECT accession_number FROM oldest_pending) AS claimed
    FROM to_process
)
