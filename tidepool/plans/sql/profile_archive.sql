WITH lp AS (
  SELECT DISTINCT path, string_split(path, '/') AS p FROM archive_files),
lf AS (
  SELECT path, p[5] AS file_name, CAST(p[2] AS INTEGER) AS year, CAST(p[3] AS INTEGER) AS month, p[4] AS subfolder
  FROM lp
  WHERE len(p) = 5 AND p[1] = 'archive' AND regexp_full_match(p[2], '[0-9]{4}')
    AND p[3] IN ('01','02','03','04','05','06','07','08','09','10','11','12') AND p[4] <> '' AND p[5] <> ''),
nm AS (
  SELECT *, CASE WHEN starts_with(s2, 'NDBC_') THEN substring(s2, 6) ELSE s2 END AS st0
  FROM (SELECT *, CASE WHEN starts_with(s1, 'sim_') THEN substring(s1, 5) ELSE s1 END AS s2
        FROM (SELECT *, CASE WHEN starts_with(file_name, 'simdata_') THEN substring(file_name, 9) ELSE file_name END AS s1
              FROM lf))),
named AS (
  SELECT path, file_name, year, month, subfolder,
         nullif(CASE WHEN strpos(st0, '_') > 0 THEN split_part(st0, '_', 1) END, '') AS station
  FROM nm),
cand AS (
  SELECT year, month, subfolder, station, arg_min(path, file_name) AS path, min(file_name) AS file_name,
         regexp_replace(min(file_name), '[.]csv$', '') AS dataset
  FROM named WHERE NOT contains(file_name, '_adcp_') AND ends_with(file_name, '.csv') AND station IS NOT NULL
  GROUP BY year, month, subfolder, station),
sel AS (
  SELECT year, month, station, dataset, path, file_name FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY file_name) AS r
    FROM cand WHERE year = 2021 AND subfolder = 'csv') WHERE r <= 5),
pend AS (
  SELECT * FROM sel
  WHERE 'archive/' || CAST(year AS VARCHAR) || '/' || lpad(CAST(month AS VARCHAR), 2, '0') || '/analysis/analysis_' || file_name
        NOT IN (SELECT path FROM stored_profiles)),
l AS (
  SELECT DISTINCT ON (path, line_no) path, line_no, regexp_replace(line, '\r$', '') AS line
  FROM obs_lines WHERE path IN (SELECT path FROM pend) ORDER BY path, line_no),
h AS (SELECT path, string_split(line, ',') AS header FROM l WHERE line_no = 0),
r AS (SELECT l.path, l.line_no, string_split(l.line, ',') AS cells, h.header
      FROM l LEFT JOIN h USING (path) WHERE l.line_no > 0 AND l.line <> ''),
good AS (SELECT * FROM r
         WHERE header IS NOT NULL AND len(cells) = len(header)
           AND regexp_full_match(cells[1], '[+-]?[0-9]+') AND TRY_CAST(cells[1] AS BIGINT) IS NOT NULL),
cur AS (
  SELECT pend.station, pend.dataset, pend.year AS sel_year, pend.month AS sel_month, header[i] AS field,
         CAST(i - 1 AS INTEGER) AS field_pos, to_timestamp(CAST(cells[1] AS BIGINT)) AS ts,
         nullif(cells[i], '') AS raw, good.line_no
  FROM good JOIN pend USING (path), unnest(range(2, len(cells) + 1)) AS u(i)),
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
cal AS (SELECT DISTINCT dataset, sel_year AS year, sel_month AS month FROM cur),
clean AS (
  SELECT p.station, p.dataset, cal.year, cal.month, p.field, p.field_pos, p.ts, p.line_no, t.data_type,
         CASE WHEN t.data_type <> 'object' AND p.v BETWEEN -1e6 AND 1e34
                   AND NOT (t.complete_whole AND p.v = -32767) THEN p.v END AS value,
         CASE WHEN t.data_type = 'object' AND NOT p.miss THEN p.raw END AS text
  FROM p JOIN t USING (dataset, field) JOIN cal USING (dataset)),
num AS (SELECT dataset, field, ts, value,
               CAST(row_number() OVER (PARTITION BY dataset, field ORDER BY ts, line_no) AS INTEGER) AS pos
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
  GROUP BY b.dataset, b.field, b.k, b.n, step.step_hours),
top AS (SELECT dataset, field, max(magnitude) AS m FROM spec GROUP BY dataset, field),
peak AS (SELECT s.dataset, s.field, min(s.k) AS k, max(s.n) AS n, arg_min(s.freq_per_hour, s.k) AS f
         FROM spec s JOIN top USING (dataset, field)
         WHERE s.magnitude >= (1 - 1e-9) * top.m GROUP BY s.dataset, s.field),
period AS (SELECT dataset, field,
                  CASE WHEN n <= 1 OR f IS NULL THEN NULL WHEN k = 0 THEN CAST('inf' AS DOUBLE)
                       ELSE 1.0 / f END AS period_hours FROM peak),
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
         FROM ent JOIN small USING (dataset, field) GROUP BY ent.dataset, ent.field),
mom AS (SELECT dataset, field, min(station) AS station, min(year) AS year, min(month) AS month,
               min(field_pos) AS field_pos, min(data_type) AS data_type,
               count(*) AS num_values, count(*) FILTER (WHERE value IS NULL AND text IS NULL) AS num_nulls,
               min(value) AS min, max(value) AS max, min(text) AS min_text, max(text) AS max_text,
               avg(value) AS mean, stddev_samp(value) AS stddev, median(value) AS median
        FROM clean GROUP BY dataset, field),
best AS (SELECT dataset, field, value, text,
                row_number() OVER (PARTITION BY dataset, field ORDER BY cnt DESC, value, text) AS rn FROM vc),
lagged AS (SELECT dataset, field, value, lag(value) OVER (PARTITION BY dataset, field ORDER BY ts, line_no) AS prev
           FROM clean WHERE data_type <> 'object'),
ac AS (SELECT dataset, field,
              CASE WHEN regr_sxx(value, prev) > 0 AND regr_syy(value, prev) > 0
                   THEN regr_sxy(value, prev) / sqrt(regr_sxx(value, prev) * regr_syy(value, prev)) END AS autocorr
       FROM lagged GROUP BY dataset, field)
SELECT mom.dataset, mom.station, mom.year, mom.month, mom.field, mom.field_pos, mom.data_type,
       mom.min, mom.max, mom.mean, mom.stddev, mom.median, best.value AS mode,
       mom.min_text, mom.max_text, best.text AS mode_text, mom.num_values, mom.num_nulls,
       coalesce(nu.nu, 0) AS num_unique, ac.autocorr,
       CASE WHEN mom.data_type <> 'object' THEN period.period_hours END AS period_hours, dist.distrib
FROM mom
LEFT JOIN best ON best.dataset = mom.dataset AND best.field = mom.field AND best.rn = 1
LEFT JOIN nu ON nu.dataset = mom.dataset AND nu.field = mom.field
LEFT JOIN ac ON ac.dataset = mom.dataset AND ac.field = mom.field
LEFT JOIN period ON period.dataset = mom.dataset AND period.field = mom.field
LEFT JOIN dist ON dist.dataset = mom.dataset AND dist.field = mom.field
