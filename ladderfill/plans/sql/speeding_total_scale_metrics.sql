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
m AS (SELECT target, intercept, coefficients FROM imputation_models WHERE segment = 'all'),
p AS (SELECT sp.*, m.target, m.intercept + m.coefficients[1] * (CASE m.target WHEN 'seconds_over75' THEN seconds_over80_per_km ELSE meters_over80_per_km END)
   + m.coefficients[2] * distance_per_trip + m.coefficients[3] * mean_speed AS p FROM sp CROSS JOIN m WHERE split = 'test'),
rows AS (SELECT target, 'rate' AS scale, CASE target WHEN 'seconds_over75' THEN seconds_over75_per_km ELSE meters_over75_per_km END AS label, p AS pred FROM p
  UNION ALL SELECT target, 'total', CASE target WHEN 'seconds_over75' THEN seconds_over75 ELSE meters_over75 END, p * km FROM p)
SELECT target, scale, count(*) AS n,
  CASE WHEN var_pop(label) > 0 THEN 1 - avg((label - pred) * (label - pred)) / var_pop(label) END AS r2,
  avg((label - pred) * (label - pred)) AS mse, sqrt(avg((label - pred) * (label - pred))) AS rmse, avg(abs(label - pred)) AS mae FROM rows WHERE pred IS NOT NULL AND label IS NOT NULL GROUP BY target, scale
