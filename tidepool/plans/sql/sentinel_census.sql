WITH cur AS (
  SELECT station, dataset, field, field_pos, ts, raw, batch_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, field, ts
                                 ORDER BY ingested_at DESC, batch_id DESC) AS rn
    FROM readings) WHERE rn = 1),
p AS (
  SELECT *,
         raw IS NULL OR trim(raw) = '' OR lower(trim(raw)) = 'nan' AS miss,
         CASE WHEN NOT (raw IS NULL OR trim(raw) = '' OR lower(trim(raw)) = 'nan')
                   AND regexp_full_match(trim(raw), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(raw) AS DOUBLE) END AS v
  FROM cur),
f AS (
  SELECT dataset, field, min(field_pos) AS field_pos, count(*) AS n_rows,
         count(*) FILTER (WHERE miss) AS n_missing,
         count(*) FILTER (WHERE NOT miss AND v IS NULL) AS n_text,
         count(*) FILTER (WHERE v > 1e34) AS n_above,
         count(*) FILTER (WHERE v < -1e6) AS n_below,
         count(*) FILTER (WHERE v BETWEEN -1e6 AND 1e34 AND v <> floor(v)) AS n_fraction,
         count(*) FILTER (WHERE v = -32767) AS n_sentinel,
         min(ts) AS min_ts
  FROM p GROUP BY dataset, field),
t AS (
  SELECT *,
         n_missing = 0 AND n_above = 0 AND n_below = 0 AND n_fraction = 0 AS complete_whole,
         CASE WHEN n_text > 0 THEN 'object'
              WHEN n_missing = 0 AND n_above = 0 AND n_below = 0 AND n_fraction = 0 AND n_sentinel = 0 THEN 'int64'
              ELSE 'float64' END AS data_type
  FROM f)
SELECT dataset, field, n_rows, n_missing, n_above, n_below,
       CASE WHEN complete_whole THEN n_sentinel ELSE 0 END AS n_sentinel_masked,
       CASE WHEN complete_whole THEN 0 ELSE n_sentinel END AS n_sentinel_kept
FROM t WHERE data_type <> 'object'
