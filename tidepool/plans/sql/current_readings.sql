WITH cur AS (
  SELECT station, dataset, field, field_pos, ts, raw, batch_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, field, ts
                                 ORDER BY ingested_at DESC, batch_id DESC) AS rn
    FROM readings) WHERE rn = 1)
SELECT * FROM cur
