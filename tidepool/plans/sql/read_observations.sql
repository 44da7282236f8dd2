WITH l AS (
  SELECT DISTINCT ON (path, line_no) path, line_no, regexp_replace(line, '\r$', '') AS line
  FROM obs_lines ORDER BY path, line_no),
h AS (SELECT path, string_split(line, ',') AS header FROM l WHERE line_no = 0),
r AS (SELECT l.path, l.line_no, string_split(l.line, ',') AS cells, h.header
      FROM l LEFT JOIN h USING (path) WHERE l.line_no > 0 AND l.line <> ''),
good AS (SELECT * FROM r
         WHERE header IS NOT NULL AND len(cells) = len(header)
           AND regexp_full_match(cells[1], '[+-]?[0-9]+') AND TRY_CAST(cells[1] AS BIGINT) IS NOT NULL)
SELECT path, regexp_replace(string_split(path, '/')[-1], '[.]csv$', '') AS dataset, line_no,
       header[i] AS field, CAST(i - 1 AS INTEGER) AS field_pos, to_timestamp(CAST(cells[1] AS BIGINT)) AS ts,
       nullif(cells[i], '') AS raw
FROM good, unnest(range(2, len(cells) + 1)) AS u(i)
