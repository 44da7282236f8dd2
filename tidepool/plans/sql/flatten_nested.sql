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
last AS (SELECT dataset, max(field_pos) AS lastpos,
                bool_or(field = 'time.1') AS has_t, bool_or(field = 'time_wpm_20.1') AS has_w FROM cat GROUP BY dataset),
extra AS (
  SELECT c.dataset, 'time.1' AS field, CAST(l.lastpos + 1 AS INTEGER) AS field_pos, 'epoch' AS kind,
         CAST(NULL AS VARCHAR[]) AS vals, 0 AS n_values, len(c.time) AS n_time, c.time
  FROM containers c JOIN last l USING (dataset) WHERE NOT l.has_t
  UNION ALL
  SELECT c.dataset, 'time_wpm_20.1', CAST(l.lastpos + 1 + CASE WHEN l.has_t THEN 0 ELSE 1 END AS INTEGER), 'epoch',
         CAST(NULL AS VARCHAR[]), 0, len(c.time), c.time
  FROM containers c JOIN last l USING (dataset) WHERE NOT l.has_w),
allf AS (SELECT dataset, field, field_pos, kind, vals, n_values, n_time, time FROM cat
         UNION ALL SELECT * FROM extra)
SELECT f.dataset, f.field, f.field_pos, to_timestamp(f.time[u.i]) AS ts,
       CASE WHEN f.kind = 'datetime' THEN strftime(to_timestamp(f.time[u.i]) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
            WHEN f.field IN ('time.1', 'time_wpm_20.1') THEN CAST(f.time[u.i] AS VARCHAR)
            WHEN f.kind = 'root' THEN CASE WHEN f.n_values > 0 THEN f.vals[1] ELSE '0' END
            WHEN f.n_values = f.n_time THEN f.vals[u.i]
            ELSE '0' END AS raw
FROM allf f, unnest(range(1, len(f.time) + 1)) AS u(i)
WHERE f.n_time > 0 AND f.time[u.i] IS NOT NULL
