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
rm AS (SELECT request_id, basis_year, subfolder, max_stations, out_year_from, out_year_to,
              unnest(range(least(month_from, month_to), greatest(month_from, month_to) + 1)) AS month
       FROM synth_requests),
ch AS (
  SELECT * FROM (
    SELECT rm.request_id, rm.month, rm.out_year_from, rm.out_year_to, rm.max_stations, c.station, c.path, c.dataset,
           row_number() OVER (PARTITION BY rm.request_id, rm.month ORDER BY c.file_name) AS r
    FROM rm JOIN cand c ON c.year = rm.basis_year AND c.month = rm.month AND c.subfolder = rm.subfolder)
  WHERE r <= max_stations),
targets AS (
  SELECT request_id,
         CAST(unnest(range(least(out_year_from, out_year_to), greatest(out_year_from, out_year_to) + 1)) AS INTEGER) AS year,
         CAST(month AS INTEGER) AS month, station, path AS basis_path, dataset AS basis_dataset
  FROM ch)
SELECT * FROM targets
