-- The three most used protocols per subdivision by distinct encounters.
WITH c AS (
  SELECT subdivision_name, protocol_name, count(DISTINCT pat_enc_csn_id) AS n
  FROM order_set_events WHERE subdivision_name IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY subdivision_name ORDER BY n DESC, protocol_name ASC NULLS LAST) AS k FROM c
)
SELECT subdivision_name, k::INTEGER AS protocol_rank, protocol_name, n::BIGINT AS n_encounters FROM r WHERE k <= 3
