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
  FROM f),
cal AS (SELECT dataset, CAST(year(min(min_ts)) AS INTEGER) AS year, CAST(month(min(min_ts)) AS INTEGER) AS month
        FROM t GROUP BY dataset),
clean AS (
  SELECT p.station, p.dataset, cal.year, cal.month, p.field, p.field_pos, p.ts, t.data_type,
         CASE WHEN t.data_type <> 'object' AND p.v BETWEEN -1e6 AND 1e34
                   AND NOT (t.complete_whole AND p.v = -32767) THEN p.v END AS value,
         CASE WHEN t.data_type = 'object' AND NOT p.miss THEN p.raw END AS text
  FROM p JOIN t USING (dataset, field) JOIN cal USING (dataset)),
vc AS (SELECT dataset, field, value, text, count(*) AS cnt FROM clean
       WHERE value IS NOT NULL OR text IS NOT NULL GROUP BY dataset, field, value, text),
tot AS (SELECT dataset, field, count(*) AS nv, count(*) FILTER (WHERE value IS NULL AND text IS NULL) AS nn
        FROM clean GROUP BY dataset, field),
nu AS (SELECT dataset, field, count(*) AS nu FROM vc GROUP BY dataset, field),
small AS (SELECT tot.*, coalesce(nu.nu, 0) AS nu FROM tot LEFT JOIN nu USING (dataset, field)
          WHERE coalesce(nu.nu, 0) <= 8),
ent AS (SELECT vc.dataset, vc.field, 0 AS isnull, vc.cnt, vc.value,
               CASE WHEN starts_with(vc.text, 'b''') AND ends_with(vc.text, '''') AND length(vc.text) >= 3
                    THEN substring(vc.text, 3, length(vc.text) - 3) ELSE vc.text END AS text
        FROM vc JOIN small USING (dataset, field)
        UNION ALL
        SELECT dataset, field, 1, nn, NULL, NULL FROM small WHERE nn > 0),
dist AS (SELECT ent.dataset, ent.field,
                list({'value': ent.value, 'text': ent.text, 'prob': ent.cnt / small.nv}
                     ORDER BY ent.cnt DESC, ent.isnull, ent.value, ent.text) AS distrib
         FROM ent JOIN small USING (dataset, field) GROUP BY ent.dataset, ent.field)
SELECT s.dataset, s.field, dist.distrib
FROM (SELECT DISTINCT dataset, field FROM clean) s LEFT JOIN dist USING (dataset, field)
