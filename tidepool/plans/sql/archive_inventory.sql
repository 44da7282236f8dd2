WITH lp AS (SELECT path, max(size_bytes) AS size_bytes, string_split(path, '/') AS p FROM archive_files GROUP BY path),
k AS (
  SELECT *, p[len(p)] AS nm0, len(p) = 5 AND p[4] = 'csv' AND ends_with(p[5], '.csv') AS is_csv,
         len(p) = 4 AND ends_with(p[4], '.nc') AS is_nc
  FROM lp WHERE p[1] = 'archive' AND regexp_full_match(p[2], '[0-9]{4}')
    AND p[3] IN ('01','02','03','04','05','06','07','08','09','10','11','12')),
nm AS (
  SELECT *, CASE WHEN starts_with(s2, 'NDBC_') THEN substring(s2, 6) ELSE s2 END AS st0
  FROM (SELECT *, CASE WHEN starts_with(s1, 'sim_') THEN substring(s1, 5) ELSE s1 END AS s2
        FROM (SELECT *, CASE WHEN starts_with(nm0, 'simdata_') THEN substring(nm0, 9) ELSE nm0 END AS s1
              FROM k WHERE is_csv OR is_nc))),
named AS (SELECT *, nullif(CASE WHEN strpos(st0, '_') > 0 THEN split_part(st0, '_', 1) END, '') AS station FROM nm)
SELECT station, CAST(p[2] AS INTEGER) AS year, CAST(p[3] AS INTEGER) AS month,
       count(*) FILTER (WHERE is_csv) AS csv_files, count(*) FILTER (WHERE is_nc) AS nc_files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM named WHERE station IS NOT NULL GROUP BY station, p[2], p[3]
