SELECT dataset, to_timestamp(t) AS ts, strftime(to_timestamp(t) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS datetime_text,
       CAST(t AS BIGINT) AS time_epoch, CAST(t AS BIGINT) AS time_wpm_20_epoch
FROM (SELECT dataset, unnest(time) AS t FROM containers) WHERE t IS NOT NULL
