"""DuckDB versions of the corpus queries expressible in SQL, using all-pairs comparison."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), FALSE) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a, usable b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

_NEAREST_CENTROIDS = """members_{done} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((v.value - c.value) * (v.value - c.value))::BIGINT AS distance
    FROM components v JOIN centroids_{done} c USING (place)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_UPDATED_CENTROIDS = """centroids_{next} AS MATERIALIZED (
    SELECT cluster, place, coalesce(mean, value) AS value
    FROM centroids_{done} LEFT JOIN (
        SELECT cluster, place, floor(sum(value) / count(*))::BIGINT AS mean
        FROM members_{done} JOIN components USING (vec_id) GROUP BY cluster, place
    ) USING (cluster, place)
)"""

_KMEANS_ITERATIONS = ", ".join(
    f"{_NEAREST_CENTROIDS}, {_UPDATED_CENTROIDS}".format(
        done=iteration, next=iteration + 1
    )
    for iteration in range(5)
)

EMBEDDING_CLUSTERS = f"""
WITH components AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS place,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(embedding) = 64 AND list_bool_and([coalesce(isfinite(x), FALSE) FOR x IN embedding])
), drawn AS (
    SELECT vec_id, row_number() OVER (ORDER BY sha256('2:' || vec_id))::INT - 1 AS cluster
    FROM components WHERE place = 0
), centroids_0 AS (
    SELECT cluster, place, value FROM components JOIN drawn USING (vec_id) WHERE cluster < 40
), {_KMEANS_ITERATIONS}, {_NEAREST_CENTROIDS.format(done=5)}, digests AS (
    SELECT cluster, sha256(string_agg(value::VARCHAR, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids_5 GROUP BY cluster
)
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia,
       centroid_sha256
FROM members_5 JOIN digests USING (cluster)
"""
