-- uses: company_directory
SELECT DISTINCT cik FROM company_directory
