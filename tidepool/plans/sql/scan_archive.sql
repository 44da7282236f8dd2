WITH lp AS (SELECT DISTINCT path, string_split(path, '/') AS p FROM archive_files)
SELECT path, p[5] AS file_name, CAST(p[2] AS INTEGER) AS year, CAST(p[3] AS INTEGER) AS month
FROM lp
WHERE len(p) = 5 AND p[1] = 'archive' AND p[2] = '2021'
  AND p[3] IN ('01','02','03','04','05','06','07','08','09','10','11','12') AND p[4] = 'csv' AND p[5] <> ''
