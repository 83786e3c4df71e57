-- uses: company_interlocks
WITH RECURSIVE links AS (
    SELECT cik_a AS here, cik_b AS there FROM company_interlocks
    UNION ALL
    SELECT cik_b, cik_a FROM company_interlocks
),
reachable(cik, other) AS (
    SELECT here, here FROM links
    UNION
    SELECT cik, there FROM reachable JOIN links ON here = other
)
SELECT cik, min(other) AS group_cik, count(*) AS group_size FROM reachable GROUP BY cik
