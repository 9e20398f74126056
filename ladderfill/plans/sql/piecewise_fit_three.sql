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
fit AS (SELECT CASE WHEN seconds_over80 <= 681 THEN 'small' WHEN seconds_over80 <= 2845 THEN 'medium' ELSE 'large' END AS segment,
  seconds_over80, meters, seconds_over75 FROM sp WHERE split = 'train' AND seconds_over80 IS NOT NULL AND meters IS NOT NULL AND seconds_over75 IS NOT NULL),
mom AS (SELECT segment, count(*) AS n, avg(seconds_over80) AS m1, avg(meters) AS m2, avg(seconds_over75) AS my, var_pop(seconds_over80) AS v11, var_pop(meters) AS v22,
  covar_pop(seconds_over80, meters) AS v12, covar_pop(seconds_over80, seconds_over75) AS c1y, covar_pop(meters, seconds_over75) AS c2y FROM fit GROUP BY segment),
sol AS (SELECT *, v11 * v22 - v12 * v12 AS det FROM mom),
coef AS (SELECT segment, n, (c1y * v22 - c2y * v12) / det AS b1, (c2y * v11 - c1y * v12) / det AS b2, my, m1, m2 FROM sol WHERE n >= 3 AND det > 0),
est AS (SELECT segment, n, my - b1 * m1 - b2 * m2 AS b0, b1, b2 FROM coef),
segs AS (SELECT * FROM (VALUES ('small'), ('medium'), ('large')) s(segment)),
terms AS (SELECT * FROM (VALUES ('intercept', 0), ('seconds_over80', 1), ('meters', 2)) t(term, ord))
SELECT g.segment, terms.term, CASE terms.ord WHEN 0 THEN e.b0 WHEN 1 THEN e.b1 ELSE e.b2 END AS estimate,
  coalesce((SELECT count(*) FROM fit WHERE fit.segment = g.segment), 0) AS n_rows
FROM segs g CROSS JOIN terms LEFT JOIN est e ON e.segment = g.segment
