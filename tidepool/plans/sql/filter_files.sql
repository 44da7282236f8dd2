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
filt AS (SELECT path, file_name, year, month, station FROM named
         WHERE subfolder = 'csv' AND NOT contains(file_name, '_adcp_') AND ends_with(file_name, '.csv'))
SELECT * FROM filt
