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
fit AS (SELECT meters_over80_per_km AS x1, distance_per_trip AS x2, mean_speed AS x3, meters_over75_per_km AS y FROM sp
  WHERE split = 'train' AND meters_over80_per_km IS NOT NULL AND distance_per_trip IS NOT NULL AND mean_speed IS NOT NULL AND meters_over75_per_km IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x1) m1, avg(x2) m2, avg(x3) m3, avg(y) my,
  var_pop(x1) a, covar_pop(x1, x2) b, covar_pop(x1, x3) c, var_pop(x2) d, covar_pop(x2, x3) e, var_pop(x3) f,
  covar_pop(x1, y) y1, covar_pop(x2, y) y2, covar_pop(x3, y) y3 FROM fit),
inv AS (SELECT *, a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d) AS det FROM m),
beta AS (SELECT n, m1, m2, m3, my,
  ((d * f - e * e) * y1 + (c * e - b * f) * y2 + (b * e - c * d) * y3) / det AS b1,
  ((c * e - b * f) * y1 + (a * f - c * c) * y2 + (b * c - a * e) * y3) / det AS b2,
  ((b * e - c * d) * y1 + (b * c - a * e) * y2 + (a * d - b * b) * y3) / det AS b3 FROM inv WHERE n >= 4 AND det <> 0)
SELECT 'meters_over75' AS target, 'all' AS segment, t.term,
  CASE t.term WHEN 'intercept' THEN my - b1 * m1 - b2 * m2 - b3 * m3 WHEN 'meters_over80_per_km' THEN b1 WHEN 'distance_per_trip' THEN b2 ELSE b3 END AS estimate,
  (SELECT count(*) FROM fit) AS n_rows
FROM (VALUES ('intercept'), ('meters_over80_per_km'), ('distance_per_trip'), ('mean_speed')) t(term) LEFT JOIN beta ON true
