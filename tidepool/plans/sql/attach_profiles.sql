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
  FROM ch),
s AS (SELECT DISTINCT ON (path, line_no) * FROM stored_profiles ORDER BY path, line_no),
d AS (
  SELECT s.*, CASE WHEN trim(distrib) IS NULL OR trim(distrib) IN ('', '{}') OR upper(trim(distrib)) = 'NA' THEN NULL ELSE
         list_transform(
           list_zip(regexp_extract_all(trim(distrib), '(''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|[^:,{}\s]+)\s*:\s*([^,}\s]+)', 1),
                    regexp_extract_all(trim(distrib), '(''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|[^:,{}\s]+)\s*:\s*([^,}\s]+)', 2)),
           lambda z: {'value': CASE WHEN NOT (starts_with(z[1], '''') OR starts_with(z[1], '"')) AND lower(z[1]) <> 'nan'
                               THEN CASE WHEN lower(trim(z[1])) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
            WHEN lower(trim(z[1])) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
            WHEN regexp_full_match(trim(z[1]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(z[1]) AS DOUBLE) END END,
                 'text': CASE WHEN starts_with(z[1], '''') OR starts_with(z[1], '"')
                              THEN regexp_replace(substring(z[1], 2, length(z[1]) - 2), '\\(.)', '\1', 'g') END,
                 'prob': CASE WHEN lower(trim(z[2])) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
            WHEN lower(trim(z[2])) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
            WHEN regexp_full_match(trim(z[2]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(z[2]) AS DOUBLE) END}) END AS dl
  FROM s),
rp AS (
  SELECT nullif(regexp_extract(string_split(path, '/')[-1], '^analysis_(.*)[.]csv$', 1), '') AS dataset,
         TRY_CAST(regexp_extract(path, '^archive/([0-9]{4})/([0-9]{2})/analysis/', 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(path, '^archive/([0-9]{4})/([0-9]{2})/analysis/', 2) AS INTEGER) AS month,
         field_name AS field, CAST(line_no AS INTEGER) AS field_pos, data_type,
         CASE WHEN data_type IN ('int64', 'float64') THEN CASE WHEN lower(trim(min)) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
            WHEN lower(trim(min)) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
            WHEN regexp_full_match(trim(min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(min) AS DOUBLE) END END AS min,
         CASE WHEN data_type IN ('int64', 'float64') THEN CASE WHEN lower(trim(max)) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
            WHEN lower(trim(max)) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
            WHEN regexp_full_match(trim(max), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(max) AS DOUBLE) END END AS max,
         CASE WHEN data_type IN ('int64', 'float64') THEN CASE WHEN lower(trim(mean)) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
            WHEN lower(trim(mean)) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
            WHEN regexp_full_match(trim(mean), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mean) AS DOUBLE) END END AS mean,
         CASE WHEN data_type IN ('int64', 'float64') THEN CASE WHEN lower(trim(std_dev)) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
            WHEN lower(trim(std_dev)) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
            WHEN regexp_full_match(trim(std_dev), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(std_dev) AS DOUBLE) END END AS stddev,
         CASE WHEN data_type IN ('int64', 'float64') THEN CASE WHEN lower(trim(median)) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
            WHEN lower(trim(median)) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
            WHEN regexp_full_match(trim(median), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(median) AS DOUBLE) END END AS median,
         CASE WHEN data_type IN ('int64', 'float64') THEN CASE WHEN lower(trim(mode)) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
            WHEN lower(trim(mode)) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
            WHEN regexp_full_match(trim(mode), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mode) AS DOUBLE) END END AS mode,
         CASE WHEN data_type NOT IN ('int64', 'float64') THEN min END AS min_text,
         CASE WHEN data_type NOT IN ('int64', 'float64') THEN max END AS max_text,
         CASE WHEN data_type NOT IN ('int64', 'float64') THEN mode END AS mode_text,
         CASE WHEN regexp_full_match(trim(num_values), '[+-]?[0-9]+') THEN TRY_CAST(trim(num_values) AS BIGINT) END AS num_values,
         CASE WHEN regexp_full_match(trim(num_nulls), '[+-]?[0-9]+') THEN TRY_CAST(trim(num_nulls) AS BIGINT) END AS num_nulls,
         CASE WHEN regexp_full_match(trim(num_unique), '[+-]?[0-9]+') THEN TRY_CAST(trim(num_unique) AS BIGINT) END AS num_unique,
         CASE WHEN lower(trim(auto_corr)) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
            WHEN lower(trim(auto_corr)) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
            WHEN regexp_full_match(trim(auto_corr), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(auto_corr) AS DOUBLE) END AS autocorr, CASE WHEN lower(trim(fft)) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
            WHEN lower(trim(fft)) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
            WHEN regexp_full_match(trim(fft), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fft) AS DOUBLE) END AS period_hours, dl AS distrib
  FROM d),
att AS (
  SELECT t.request_id, t.year, t.month, t.station, p.field, p.field_pos, p.data_type, p.mean, p.stddev, p.distrib,
         ends_with(regexp_replace(p.field, '[.][^.]*$', ''), '_qc') AS categorical
  FROM targets t JOIN synth_requests q USING (request_id)
  JOIN rp p ON p.dataset = t.basis_dataset AND p.year = q.basis_year AND p.month = t.month)
SELECT * FROM att
