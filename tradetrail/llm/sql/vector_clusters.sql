WITH vectors AS (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('1:' || vec_id))::INT - 1 AS lot
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), entries AS (
    SELECT vec_id, lot, unnest(range(64)) AS place,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM vectors
), centroids_0 AS (
    SELECT lot AS cluster, place, x AS c FROM entries WHERE lot < 16
), assigned_0 AS (
    SELECT vec_id, min((distance, cluster))[2] AS cluster, min(distance) AS distance
    FROM (SELECT vec_id, cluster, sum((x - c) * (x - c)) AS distance
          FROM entries JOIN centroids_0 USING (place) GROUP BY ALL)
    GROUP BY vec_id
), centroids_1 AS (
    SELECT cluster, place, coalesce(mean, c) AS c
    FROM centroids_0 LEFT JOIN (
        SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM entries JOIN assigned_0 USING (vec_id) GROUP BY ALL
    ) USING (cluster, place)
), assigned_1 AS (
    SELECT vec_id, min((distance, cluster))[2] AS cluster, min(distance) AS distance
    FROM (SELECT vec_id, cluster, sum((x - c) * (x - c)) AS distance
          FROM entries JOIN centroids_1 USING (place) GROUP BY ALL)
    GROUP BY vec_id
), centroids_2 AS (
    SELECT cluster, place, coalesce(mean, c) AS c
    FROM centroids_1 LEFT JOIN (
        SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM entries JOIN assigned_1 USING (vec_id) GROUP BY ALL
    ) USING (cluster, place)
), assigned_2 AS (
    SELECT vec_id, min((distance, cluster))[2] AS cluster, min(distance) AS distance
    FROM (SELECT vec_id, cluster, sum((x - c) * (x - c)) AS distance
          FROM entries JOIN centroids_2 USING (place) GROUP BY ALL)
    GROUP BY vec_id
), centroids_3 AS (
    SELECT cluster, place, coalesce(mean, c) AS c
    FROM centroids_2 LEFT JOIN (
        SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM entries JOIN assigned_2 USING (vec_id) GROUP BY ALL
    ) USING (cluster, place)
), assigned_3 AS (
    SELECT vec_id, min((distance, cluster))[2] AS cluster, min(distance) AS distance
    FROM (SELECT vec_id, cluster, sum((x - c) * (x - c)) AS distance
          FROM entries JOIN centroids_3 USING (place) GROUP BY ALL)
    GROUP BY vec_id
)
SELECT vec_id, cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       centroid_sha256
FROM assigned_3 JOIN (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids_3 GROUP BY cluster
) USING (cluster)
