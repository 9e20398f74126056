WITH v AS (SELECT 'spring' AS archive, vin FROM archive_spring UNION ALL SELECT 'autumn', vin FROM archive_autumn),
t AS (SELECT archive, vin, regexp_replace(vin, '^\s+|\s+$', '', 'g') AS tv FROM v)
SELECT archive, count(*) AS rows, count(*) FILTER (WHERE tv = '00000000000000000') AS placeholder, count(*) FILTER (WHERE vin <> tv) AS padded,
  count(*) FILTER (WHERE regexp_matches(vin, '[a-z]')) AS lower, count(*) FILTER (WHERE length(tv) <> 17) AS bad_length FROM t GROUP BY archive
