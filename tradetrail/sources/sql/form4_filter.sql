-- uses: submissions_index
SELECT DISTINCT cik, accession_number, acceptance_datetime FROM submissions_index WHERE form = '4'
