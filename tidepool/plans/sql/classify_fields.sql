SELECT dataset, field,
       ends_with(regexp_replace(field, '[.][^.]*$', ''), '_qc') AS categorical
FROM (SELECT DISTINCT dataset, field FROM readings)
