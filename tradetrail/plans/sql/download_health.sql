SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
       count(*) AS n_attempts,
       count(*) FILTER (NOT throttled AND http_status < 400 AND body IS NOT NULL) AS n_succeeded,
       count(*) FILTER (throttled) AS n_throttled,
       count(*) FILTER (NOT throttled AND http_status IS NULL) AS n_timed_out,
       count(*) FILTER (NOT throttled AND http_status >= 500) AS n_server_errors,
       count(*) FILTER (NOT throttled AND http_status BETWEEN 400 AND 499) AS n_client_errors,
       count(*) FILTER (NOT throttled AND http_status < 400 AND body IS NULL) AS n_empty
FROM (
    SELECT DISTINCT *,
           (http_status = 429 OR contains(body, 'Request Rate Threshold Exceeded')) IS TRUE AS throttled
    FROM filing_texts
)
GROUP BY fetch_date
