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
num AS (SELECT dataset, field, ts, value,
               CAST(row_number() OVER (PARTITION BY dataset, field ORDER BY ts) AS INTEGER) AS pos
        FROM clean WHERE data_type <> 'object'),
nb AS (SELECT *,
              last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER w_up AS a,
              last_value(value IGNORE NULLS) OVER w_up AS va,
              first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER w_down AS b,
              first_value(value IGNORE NULLS) OVER w_down AS vb
       FROM num
       WINDOW w_up AS (PARTITION BY dataset, field ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
              w_down AS (PARTITION BY dataset, field ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
fill AS (
  SELECT dataset, field, ts, pos,
         CASE WHEN value IS NOT NULL THEN value
              WHEN a IS NOT NULL AND b IS NOT NULL THEN va + (vb - va) * (pos - a) / (b - a)
              WHEN a IS NOT NULL THEN va ELSE vb END AS filled
  FROM nb),
st AS (SELECT DISTINCT dataset, ts FROM clean),
sr AS (SELECT dataset, ts, dense_rank() OVER (PARTITION BY dataset ORDER BY ts) AS k FROM st),
step AS (SELECT dataset, (epoch_us(max(ts) FILTER (WHERE k = 2)) - epoch_us(min(ts))) / 3600e6 AS step_hours
         FROM sr GROUP BY dataset),
ser AS (SELECT dataset, field, count(*) AS n FROM fill GROUP BY dataset, field
        HAVING count(filled) > 0),
bins AS (SELECT dataset, field, n, unnest(range(0, n // 2 + 1)) AS k FROM ser),
spec AS (
  SELECT b.dataset, b.field, CAST(b.k AS INTEGER) AS k, CAST(b.n AS INTEGER) AS n,
         b.k / (b.n * step.step_hours) AS freq_per_hour,
         sqrt(pow(sum(f.filled * cos(2 * pi() * (f.pos - 1) * b.k / b.n)), 2)
              + pow(sum(f.filled * sin(2 * pi() * (f.pos - 1) * b.k / b.n)), 2)) AS magnitude
  FROM bins b JOIN fill f USING (dataset, field) LEFT JOIN step USING (dataset)
  GROUP BY b.dataset, b.field, b.k, b.n, step.step_hours)
SELECT * FROM spec
