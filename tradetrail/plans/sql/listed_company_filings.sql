-- uses: form4_filter, distinct_ciks
SELECT * FROM form4_filter SEMI JOIN distinct_ciks USING (cik)
