SELECT 'spring' AS archive, (SELECT count(*) FROM archive_spring) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM archive_spring)) AS distinct_rows,
  (SELECT count(*) FROM archive_spring) - (SELECT count(*) FROM (SELECT DISTINCT * FROM archive_spring)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT DISTINCT vin, score_dt FROM archive_spring)) AS distinct_keys,
  (SELECT count(*) FROM archive_spring WHERE regexp_replace(vin, '^\s+|\s+$', '', 'g') = '00000000000000000') AS placeholder_rows
UNION ALL
SELECT 'autumn', (SELECT count(*) FROM archive_autumn), (SELECT count(*) FROM (SELECT DISTINCT * FROM archive_autumn)),
  (SELECT count(*) FROM archive_autumn) - (SELECT count(*) FROM (SELECT DISTINCT * FROM archive_autumn)),
  (SELECT count(*) FROM (SELECT DISTINCT vin, score_dt FROM archive_autumn)),
  (SELECT count(*) FROM archive_autumn WHERE regexp_replace(vin, '^\s+|\s+$', '', 'g') = '00000000000000000')
