WITH e AS (
  SELECT dataset, 0 AS g, 0 AS a, 0 AS b, 0 AS c, 'base0.base1.datetime' AS path,
         'datetime' AS kind, CAST(NULL AS VARCHAR[]) AS vals, time FROM containers
  UNION ALL
  SELECT dataset, 1, r.i, 0, 0, 'base0.base1.' || root[r.i].name, 'root', root[r.i].values, time
  FROM containers, unnest(range(1, len(root) + 1)) AS r(i)
  UNION ALL
  SELECT dataset, 2, x.pi, y.si, z.vi,
         payloads[x.pi].name || '.' || payloads[x.pi].sensors[y.si].name || '.'
           || payloads[x.pi].sensors[y.si].variables[z.vi].name,
         'sensor', payloads[x.pi].sensors[y.si].variables[z.vi].values, time
  FROM containers, unnest(range(1, len(payloads) + 1)) AS x(pi),
       unnest(range(1, len(payloads[x.pi].sensors) + 1)) AS y(si),
       unnest(range(1, len(payloads[x.pi].sensors[y.si].variables) + 1)) AS z(vi)),
pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dataset ORDER BY g, a, b, c) AS INTEGER) AS field_pos,
         string_split(path, '.')[-1] AS variable
  FROM e),
cat AS (
  SELECT *, variable || '.' || CAST(row_number() OVER (PARTITION BY dataset, variable ORDER BY field_pos) AS VARCHAR) AS field,
         coalesce(len(vals), 0) AS n_values, coalesce(len(time), 0) AS n_time
  FROM pos),
std0 AS (SELECT DISTINCT ON (standard, field_pos) standard, field_pos, path FROM standard_fields ORDER BY standard, field_pos),
std AS (
  SELECT standard, CAST(row_number() OVER (PARTITION BY standard ORDER BY field_pos) AS INTEGER) AS pos_s, field_pos, path,
         string_split(path, '.')[-1] || '.' || CAST(row_number() OVER (PARTITION BY standard, string_split(path, '.')[-1] ORDER BY field_pos) AS VARCHAR) AS field
  FROM std0),
nd AS (SELECT dataset, count(*) AS n_fields FROM cat GROUP BY dataset),
ns AS (SELECT standard, count(*) AS n_standard FROM std GROUP BY standard),
m AS (SELECT cat.dataset, std.standard, count(*) AS n_matched,
             sum(abs(std.pos_s - cat.field_pos)) AS order_deviation
      FROM cat JOIN std ON cat.field = std.field GROUP BY cat.dataset, std.standard),
rep AS (
  SELECT nd.dataset, ns.standard, nd.n_fields, ns.n_standard, coalesce(m.n_matched, 0) AS n_matched,
         round_even(100.0 * coalesce(m.n_matched, 0) / ns.n_standard, 1) AS pct_matched,
         CAST(coalesce(m.order_deviation, 0) AS BIGINT) AS order_deviation,
         CASE WHEN coalesce(m.n_matched, 0) > 0 THEN round_even(m.order_deviation / m.n_matched, 1) END AS mean_deviation,
         ns.n_standard - coalesce(m.n_matched, 0) AS n_missing,
         nd.n_fields - coalesce(m.n_matched, 0) AS n_non_standard
  FROM nd CROSS JOIN ns LEFT JOIN m ON m.dataset = nd.dataset AND m.standard = ns.standard)
SELECT * FROM rep
