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
  FROM pos)
SELECT c.dataset, c.field, to_timestamp(t.t) AS ts,
       CASE WHEN c.n_values > 0 THEN c.vals[1] ELSE '0' END AS raw
FROM cat c, unnest(c.time) AS t(t)
WHERE c.kind = 'root' AND c.variable NOT IN ('time', 'time_wpm_20') AND t.t IS NOT NULL
