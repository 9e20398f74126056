WITH filled AS (SELECT vehicle_id, CASE WHEN MetersDistanceTraveled IS NULL OR isnan(MetersDistanceTraveled) THEN 0 ELSE MetersDistanceTraveled END AS MetersDistanceTraveled, coalesce(SecondsAccMeterPerSecSquaredGe3, 0) AS SecondsAccMeterPerSecSquaredGe3, coalesce(SecondsAccMeterPerSecSquaredGe35, 0) AS SecondsAccMeterPerSecSquaredGe35, coalesce(SecondsAccMeterPerSecSquaredGe361, 0) AS SecondsAccMeterPerSecSquaredGe361, coalesce(SecondsAccMeterPerSecSquaredGe4, 0) AS SecondsAccMeterPerSecSquaredGe4, coalesce(SecondsAccMeterPerSecSquaredGe45, 0) AS SecondsAccMeterPerSecSquaredGe45, coalesce(SecondsAccMeterPerSecSquaredGe472, 0) AS SecondsAccMeterPerSecSquaredGe472, coalesce(SecondsAccMeterPerSecSquaredGe5, 0) AS SecondsAccMeterPerSecSquaredGe5, coalesce(SecondsBrakeMeterPerSecSquaredGe3, 0) AS SecondsBrakeMeterPerSecSquaredGe3, coalesce(SecondsBrakeMeterPerSecSquaredGe35, 0) AS SecondsBrakeMeterPerSecSquaredGe35, coalesce(SecondsBrakeMeterPerSecSquaredGe361, 0) AS SecondsBrakeMeterPerSecSquaredGe361, coalesce(SecondsBrakeMeterPerSecSquaredGe4, 0) AS SecondsBrakeMeterPerSecSquaredGe4, coalesce(SecondsBrakeMeterPerSecSquaredGe45, 0) AS SecondsBrakeMeterPerSecSquaredGe45, coalesce(SecondsBrakeMeterPerSecSquaredGe472, 0) AS SecondsBrakeMeterPerSecSquaredGe472, coalesce(SecondsBrakeMeterPerSecSquaredGe5, 0) AS SecondsBrakeMeterPerSecSquaredGe5, coalesce(tripcount, 0) AS tripcount, CASE WHEN meanavespeed IS NULL OR isnan(meanavespeed) THEN 0 ELSE meanavespeed END AS meanavespeed, coalesce(SecondsOverMph75, 0) AS SecondsOverMph75, coalesce(SecondsOverMph80, 0) AS SecondsOverMph80, CASE WHEN MetersOverMph75 IS NULL OR isnan(MetersOverMph75) THEN 0 ELSE MetersOverMph75 END AS MetersOverMph75, CASE WHEN MetersOverMph80 IS NULL OR isnan(MetersOverMph80) THEN 0 ELSE MetersOverMph80 END AS MetersOverMph80 FROM target_fleet),
sp AS (SELECT vehicle_id, MetersDistanceTraveled / 1000 AS km, CAST(MetersDistanceTraveled AS DOUBLE) AS meters,
  CASE WHEN (CAST(tripcount AS DOUBLE)) <> 0 THEN (CAST(MetersDistanceTraveled AS DOUBLE)) / (CAST(tripcount AS DOUBLE)) END AS distance_per_trip, CAST(meanavespeed AS DOUBLE) AS mean_speed,
  CAST(SecondsOverMph75 AS DOUBLE) AS seconds_over75, CAST(SecondsOverMph80 AS DOUBLE) AS seconds_over80,
  CAST(MetersOverMph75 AS DOUBLE) AS meters_over75, CAST(MetersOverMph80 AS DOUBLE) AS meters_over80,
  CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsOverMph75 AS DOUBLE)) / (MetersDistanceTraveled / 1000) END AS seconds_over75_per_km,
  CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsOverMph80 AS DOUBLE)) / (MetersDistanceTraveled / 1000) END AS seconds_over80_per_km,
  CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(MetersOverMph75 AS DOUBLE)) / (MetersDistanceTraveled / 1000) END AS meters_over75_per_km,
  CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(MetersOverMph80 AS DOUBLE)) / (MetersDistanceTraveled / 1000) END AS meters_over80_per_km,
  CASE WHEN CAST(('0x' || substr(md5('100:' || CAST(vehicle_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 70 THEN 'train' ELSE 'test' END AS split
  FROM filled WHERE MetersDistanceTraveled / 1000 > 100 AND MetersDistanceTraveled / 1000 < 10000),
raw_vals AS (SELECT 'SecondsOverMph75' AS series, seconds_over75 AS v FROM sp UNION ALL SELECT 'SecondsOverMph80', seconds_over80 FROM sp UNION ALL SELECT 'MetersOverMph75', meters_over75 FROM sp UNION ALL SELECT 'MetersOverMph80', meters_over80 FROM sp),
vals AS (SELECT series, v FROM raw_vals WHERE v IS NOT NULL AND NOT isnan(v)),
st AS (SELECT series, min(v) AS mn, max(v) AS mx FROM vals GROUP BY series),
b AS (SELECT vals.series, CASE WHEN st.mx = st.mn THEN 1 ELSE least(CAST(floor((vals.v - st.mn) / ((st.mx - st.mn) / CAST(100 AS DOUBLE))) AS BIGINT) + 1, 100) END AS bin
  FROM vals JOIN st ON st.series = vals.series),
cnt AS (SELECT series, bin, count(*) AS n FROM b GROUP BY series, bin),
grid AS (SELECT series, mn, mx, unnest(range(1, CASE WHEN mx = mn THEN 1 ELSE 100 END + 1)) AS bin FROM st)
SELECT g.series, CAST(g.bin AS INTEGER) AS bin, g.mn + CAST(g.bin - 1 AS DOUBLE) * ((g.mx - g.mn) / CAST(100 AS DOUBLE)) AS low,
  g.mn + CAST(g.bin AS DOUBLE) * ((g.mx - g.mn) / CAST(100 AS DOUBLE)) AS high, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN cnt c ON c.series = g.series AND c.bin = g.bin
