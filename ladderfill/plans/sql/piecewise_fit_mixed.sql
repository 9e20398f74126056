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
fit AS (SELECT CASE WHEN seconds_over80_per_km <= 1.0830397184898577 THEN 'small' ELSE 'large' END AS segment,
  seconds_over80_per_km AS rate, mean_speed AS speed, seconds_over75_per_km AS y FROM sp
  WHERE split = 'train' AND seconds_over80_per_km IS NOT NULL AND seconds_over75_per_km IS NOT NULL),
small_fit AS (SELECT * FROM fit WHERE segment = 'small' AND speed IS NOT NULL),
ms AS (SELECT count(*) AS n, avg(rate) m1, avg(speed) m2, avg(y) my, var_pop(rate) v11, var_pop(speed) v22, covar_pop(rate, speed) v12,
  covar_pop(rate, y) c1y, covar_pop(speed, y) c2y FROM small_fit),
s AS (SELECT n, (c1y * v22 - c2y * v12) / (v11 * v22 - v12 * v12) AS b1, (c2y * v11 - c1y * v12) / (v11 * v22 - v12 * v12) AS b2, m1, m2, my FROM ms WHERE n >= 3 AND v11 * v22 - v12 * v12 > 0),
ml AS (SELECT count(*) AS n, avg(rate) m1, avg(y) my, var_pop(rate) v11, covar_pop(rate, y) c1y FROM fit WHERE segment = 'large'),
l AS (SELECT n, c1y / v11 AS b1, m1, my FROM ml WHERE n >= 2 AND v11 > 0)
SELECT 'small' AS segment, 'intercept' AS term, (SELECT my - b1 * m1 - b2 * m2 FROM s) AS estimate, (SELECT count(*) FROM small_fit) AS n_rows
UNION ALL SELECT 'small', 'rate', (SELECT b1 FROM s), (SELECT count(*) FROM small_fit)
UNION ALL SELECT 'small', 'speed', (SELECT b2 FROM s), (SELECT count(*) FROM small_fit)
UNION ALL SELECT 'large', 'intercept', (SELECT my - b1 * m1 FROM l), (SELECT count(*) FROM fit WHERE segment = 'large')
UNION ALL SELECT 'large', 'rate', (SELECT b1 FROM l), (SELECT count(*) FROM fit WHERE segment = 'large')
