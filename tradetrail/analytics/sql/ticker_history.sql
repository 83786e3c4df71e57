-- uses: directory_editions, directory_entries
WITH listings AS (
    SELECT DISTINCT cik, upper(ticker) AS symbol, edition, e.fetched_at
    FROM directory_entries JOIN directory_editions e USING (file_id)
),
runs AS (
    SELECT cik, symbol, min(fetched_at) AS valid_from, max(edition) AS last_edition
    FROM (SELECT *, edition - rank() OVER (PARTITION BY cik, symbol ORDER BY edition) AS run FROM listings)
    GROUP BY cik, symbol, run
)
SELECT cik, symbol, valid_from, fetched_at AS valid_to
FROM runs LEFT JOIN directory_editions ON edition = last_edition + 1
