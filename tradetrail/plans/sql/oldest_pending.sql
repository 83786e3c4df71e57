SELECT * FROM to_process WHERE status = 'pending' ORDER BY created_at, accession_number LIMIT 20
