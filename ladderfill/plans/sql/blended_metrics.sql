WITH dist AS (SELECT DISTINCT * FROM fleet_months),
latest AS (SELECT vehicle_id, fleet_month, max(received_at) AS mx, count(*) AS versions FROM dist GROUP BY vehicle_id, fleet_month),
top_rows AS (SELECT d.*, l.versions FROM dist d JOIN latest l ON d.vehicle_id = l.vehicle_id AND d.fleet_month = l.fleet_month AND d.received_at = l.mx),
single AS (SELECT vehicle_id, fleet_month FROM top_rows GROUP BY vehicle_id, fleet_month HAVING count(*) = 1),
cur AS (SELECT t.* FROM top_rows t JOIN single s ON t.vehicle_id = s.vehicle_id AND t.fleet_month = s.fleet_month),
rates AS (SELECT vehicle_id, fleet_month, received_at, MetersDistanceTraveled / 1000 AS km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe30 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge30_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe35 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge35_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe361 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge361_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe40 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge40_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe45 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge45_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe472 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge472_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe50 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge50_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe30 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge30_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe35 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge35_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe361 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge361_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe40 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge40_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe45 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge45_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe472 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge472_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe50 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge50_per_1000km, SecondsAccMeterPerSecSquaredGe361 AS rec_acc_ge361, SecondsAccMeterPerSecSquaredGe472 AS rec_acc_ge472, SecondsBrakeMeterPerSecSquaredGe361 AS rec_brake_ge361, SecondsBrakeMeterPerSecSquaredGe472 AS rec_brake_ge472 FROM cur),
clean AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5('100:' || CAST(vehicle_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 70 THEN 'train' ELSE 'test' END AS split FROM rates WHERE km > 100 AND km < 10000),
long AS (SELECT vehicle_id, fleet_month, km, split, 'acc_ge361' AS target, acc_ge35_per_1000km AS hi, acc_ge40_per_1000km AS lo, acc_ge361_per_1000km AS label, 'acc_ge35_per_1000km' AS hi_name, acc_ge35_per_1000km AS own_x, CAST(42.3 AS DOUBLE) AS own_cut FROM clean
  UNION ALL SELECT vehicle_id, fleet_month, km, split, 'acc_ge472' AS target, acc_ge45_per_1000km AS hi, acc_ge50_per_1000km AS lo, acc_ge472_per_1000km AS label, 'acc_ge45_per_1000km' AS hi_name, acc_ge50_per_1000km AS own_x, CAST(11.05 AS DOUBLE) AS own_cut FROM clean
  UNION ALL SELECT vehicle_id, fleet_month, km, split, 'brake_ge361' AS target, brake_ge35_per_1000km AS hi, brake_ge40_per_1000km AS lo, brake_ge361_per_1000km AS label, 'brake_ge35_per_1000km' AS hi_name, brake_ge35_per_1000km AS own_x, CAST(60.18 AS DOUBLE) AS own_cut FROM clean
  UNION ALL SELECT vehicle_id, fleet_month, km, split, 'brake_ge472' AS target, brake_ge45_per_1000km AS hi, brake_ge50_per_1000km AS lo, brake_ge472_per_1000km AS label, 'brake_ge45_per_1000km' AS hi_name, brake_ge45_per_1000km AS own_x, CAST(10.69 AS DOUBLE) AS own_cut FROM clean),
reg AS (SELECT *, CASE WHEN hi = 0 THEN 'zero' WHEN hi IS NULL OR isnan(hi) OR hi < 0 OR lo IS NULL OR isnan(lo) THEN 'invalid' WHEN hi = lo THEN 'match' ELSE 'model' END AS regime FROM long),
ms AS (SELECT target, split_feature, cut FROM imputation_models WHERE segment = 'small'),
seg AS (SELECT r.*, CASE WHEN (CASE WHEN ms.split_feature = r.hi_name THEN r.hi ELSE r.lo END) <= ms.cut THEN 'small' ELSE 'large' END AS mseg FROM reg r JOIN ms ON ms.target = r.target),
pred AS (SELECT s.*, m.intercept + m.coefficients[1] * s.hi + m.coefficients[2] * s.lo AS p FROM seg s JOIN imputation_models m ON m.target = s.target AND m.segment = s.mseg),
base AS (SELECT target, split, regime, label, CASE WHEN regime = 'zero' THEN 0.0 WHEN regime = 'match' THEN hi ELSE p END AS pred
  FROM pred WHERE label IS NOT NULL AND regime IN ('zero', 'match', 'model')),
rows AS (SELECT target, 'all' AS rule_rows, label, pred FROM base WHERE regime IN ('zero', 'match') OR split = 'test'
  UNION ALL SELECT target, 'test', label, pred FROM base WHERE split = 'test')
SELECT target, rule_rows, count(*) AS n,
  CASE WHEN var_pop(label) > 0 THEN 1 - avg((label - pred) * (label - pred)) / var_pop(label) END AS r2,
  avg((label - pred) * (label - pred)) AS mse, sqrt(avg((label - pred) * (label - pred))) AS rmse, avg(abs(label - pred)) AS mae FROM rows GROUP BY target, rule_rows
