WITH requests AS (
    SELECT DISTINCT source, request_id, fetched_at, epoch_us(fetched_at) AS micros,
           (status = 429 OR contains(body, 'Request Rate Threshold Exceeded')) IS TRUE AS is_throttled
    FROM (
        SELECT 'directory_files' AS source, file_id AS request_id, fetched_at, NULL AS status, body
        FROM directory_files
        UNION ALL SELECT 'submission_files', file_id, fetched_at, NULL, body FROM submission_files
        UNION ALL SELECT 'feed_pages', page_id, fetched_at, NULL, body FROM feed_pages
        UNION ALL SELECT 'filing_texts', fetch_id, fetched_at, http_status, body FROM filing_texts
        UNION ALL SELECT 'amendment_texts', fetch_id, fetched_at, http_status, body FROM amendment_texts
        UNION ALL SELECT 'history_texts', fetch_id, fetched_at, http_status, body FROM history_texts
    )
)
SELECT source, request_id, fetched_at, is_throttled,
       count(*) OVER (ORDER BY micros RANGE 999999 PRECEDING) AS n_in_second,
       n_in_second > 9 AS too_fast,
       max(fetched_at) FILTER (is_throttled)
           OVER (ORDER BY micros RANGE BETWEEN 659999999 PRECEDING AND 1 PRECEDING) AS throttled_at,
       throttled_at IS NOT NULL AS in_pause
FROM requests
