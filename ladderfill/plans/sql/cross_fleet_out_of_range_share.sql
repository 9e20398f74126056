WITH filled AS (SELECT vehicle_id, CASE WHEN MetersDistanceTraveled IS NULL OR isnan(MetersDistanceTraveled) THEN 0 ELSE MetersDistanceTraveled END AS MetersDistanceTraveled, coalesce(SecondsAccMeterPerSecSquaredGe3, 0) AS SecondsAccMeterPerSecSquaredGe3, coalesce(SecondsAccMeterPerSecSquaredGe35, 0) AS SecondsAccMeterPerSecSquaredGe35, coalesce(SecondsAccMeterPerSecSquaredGe361, 0) AS SecondsAccMeterPerSecSquaredGe361, coalesce(SecondsAccMeterPerSecSquaredGe4, 0) AS SecondsAccMeterPerSecSquaredGe4, coalesce(SecondsAccMeterPerSecSquaredGe45, 0) AS SecondsAccMeterPerSecSquaredGe45, coalesce(SecondsAccMeterPerSecSquaredGe472, 0) AS SecondsAccMeterPerSecSquaredGe472, coalesce(SecondsAccMeterPerSecSquaredGe5, 0) AS SecondsAccMeterPerSecSquaredGe5, coalesce(SecondsBrakeMeterPerSecSquaredGe3, 0) AS SecondsBrakeMeterPerSecSquaredGe3, coalesce(SecondsBrakeMeterPerSecSquaredGe35, 0) AS SecondsBrakeMeterPerSecSquaredGe35, coalesce(SecondsBrakeMeterPerSecSquaredGe361, 0) AS SecondsBrakeMeterPerSecSquaredGe361, coalesce(SecondsBrakeMeterPerSecSquaredGe4, 0) AS SecondsBrakeMeterPerSecSquaredGe4, coalesce(SecondsBrakeMeterPerSecSquaredGe45, 0) AS SecondsBrakeMeterPerSecSquaredGe45, coalesce(SecondsBrakeMeterPerSecSquaredGe472, 0) AS SecondsBrakeMeterPerSecSquaredGe472, coalesce(SecondsBrakeMeterPerSecSquaredGe5, 0) AS SecondsBrakeMeterPerSecSquaredGe5, coalesce(tripcount, 0) AS tripcount, CASE WHEN meanavespeed IS NULL OR isnan(meanavespeed) THEN 0 ELSE meanavespeed END AS meanavespeed, coalesce(SecondsOverMph75, 0) AS SecondsOverMph75, coalesce(SecondsOverMph80, 0) AS SecondsOverMph80, CASE WHEN MetersOverMph75 IS NULL OR isnan(MetersOverMph75) THEN 0 ELSE MetersOverMph75 END AS MetersOverMph75, CASE WHEN MetersOverMph80 IS NULL OR isnan(MetersOverMph80) THEN 0 ELSE MetersOverMph80 END AS MetersOverMph80 FROM target_fleet),
tfr AS (SELECT vehicle_id, MetersDistanceTraveled / 1000 AS km, tripcount AS trips, CASE WHEN (CAST(tripcount AS DOUBLE)) <> 0 THEN (CAST(MetersDistanceTraveled AS DOUBLE)) / (CAST(tripcount AS DOUBLE)) END AS distance_per_trip, CAST(meanavespeed AS DOUBLE) AS mean_speed, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe3 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge30_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe35 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge35_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe361 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge361_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe4 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge40_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe45 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge45_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe472 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge472_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe5 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge50_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe3 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge30_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe35 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge35_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe361 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge361_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe4 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge40_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe45 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge45_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe472 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge472_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe5 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge50_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsOverMph75 AS DOUBLE)) / (MetersDistanceTraveled / 1000) END AS seconds_over75_per_km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsOverMph80 AS DOUBLE)) / (MetersDistanceTraveled / 1000) END AS seconds_over80_per_km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(MetersOverMph75 AS DOUBLE)) / (MetersDistanceTraveled / 1000) END AS meters_over75_per_km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(MetersOverMph80 AS DOUBLE)) / (MetersDistanceTraveled / 1000) END AS meters_over80_per_km, SecondsOverMph75, SecondsOverMph80, MetersOverMph75, MetersOverMph80, MetersDistanceTraveled FROM filled),
tclean AS (SELECT * FROM tfr WHERE km > 100 AND km < 10000),
long AS (SELECT vehicle_id, km, 'acc_ge361' AS target, acc_ge35_per_1000km AS hi, acc_ge40_per_1000km AS lo, acc_ge361_per_1000km AS label, 'acc_ge35_per_1000km' AS hi_name, acc_ge35_per_1000km AS own_x, CAST(42.3 AS DOUBLE) AS own_cut FROM tclean
  UNION ALL SELECT vehicle_id, km, 'acc_ge472' AS target, acc_ge45_per_1000km AS hi, acc_ge50_per_1000km AS lo, acc_ge472_per_1000km AS label, 'acc_ge45_per_1000km' AS hi_name, acc_ge50_per_1000km AS own_x, CAST(11.05 AS DOUBLE) AS own_cut FROM tclean
  UNION ALL SELECT vehicle_id, km, 'brake_ge361' AS target, brake_ge35_per_1000km AS hi, brake_ge40_per_1000km AS lo, brake_ge361_per_1000km AS label, 'brake_ge35_per_1000km' AS hi_name, brake_ge35_per_1000km AS own_x, CAST(60.18 AS DOUBLE) AS own_cut FROM tclean
  UNION ALL SELECT vehicle_id, km, 'brake_ge472' AS target, brake_ge45_per_1000km AS hi, brake_ge50_per_1000km AS lo, brake_ge472_per_1000km AS label, 'brake_ge45_per_1000km' AS hi_name, brake_ge45_per_1000km AS own_x, CAST(10.69 AS DOUBLE) AS own_cut FROM tclean),
reg AS (SELECT *, CASE WHEN hi = 0 THEN 'zero' WHEN hi IS NULL OR isnan(hi) OR hi < 0 OR lo IS NULL OR isnan(lo) THEN 'invalid' WHEN hi = lo THEN 'match' ELSE 'model' END AS regime FROM long),
ms AS (SELECT target, split_feature, cut FROM imputation_models WHERE segment = 'small'),
seg AS (SELECT r.*, CASE WHEN (CASE WHEN ms.split_feature = r.hi_name THEN r.hi ELSE r.lo END) <= ms.cut THEN 'small' ELSE 'large' END AS mseg FROM reg r JOIN ms ON ms.target = r.target),
pred AS (SELECT s.*, m.intercept + m.coefficients[1] * s.hi + m.coefficients[2] * s.lo AS p FROM seg s JOIN imputation_models m ON m.target = s.target AND m.segment = s.mseg)
SELECT target, count(*) AS n, count(*) FILTER (WHERE p > hi) AS n_above, count(*) FILTER (WHERE p < lo) AS n_below,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE p > hi OR p < lo) / count(*) END AS share FROM pred WHERE regime = 'model' GROUP BY target
