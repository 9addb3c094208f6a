-- Clusters of mrn and pat_id values linked through shared encounters: transitive closure by recursion.
WITH RECURSIVE
e AS (
  SELECT DISTINCT 'mrn:' || a.mrn AS x, 'pat_id:' || c.pat_id AS y
  FROM appointments a JOIN charges c ON c.pat_enc_csn_id = a.csn
  WHERE a.mrn IS NOT NULL AND c.pat_id IS NOT NULL
),
u AS (SELECT x AS s, y AS t FROM e UNION SELECT y, x FROM e),
reach(n, r) AS (
  SELECT s, s FROM u
  UNION
  SELECT u.t, reach.r FROM reach JOIN u ON u.s = reach.n
)
SELECT
  CASE WHEN n LIKE 'mrn:%' THEN 'mrn' ELSE 'pat_id' END AS id_type,
  CASE WHEN n LIKE 'mrn:%' THEN substr(n, 5) ELSE substr(n, 8) END AS id_value,
  min(CASE WHEN r LIKE 'mrn:%' THEN substr(r, 5) END) AS cluster_id,
  count(DISTINCT r)::BIGINT AS cluster_size
FROM reach GROUP BY n
