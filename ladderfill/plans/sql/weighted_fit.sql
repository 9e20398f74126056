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
fit AS (SELECT CASE WHEN own_x <= own_cut THEN 'small' ELSE 'large' END AS segment, hi AS w, hi, lo, label FROM reg
  WHERE target = 'brake_ge361' AND regime = 'model' AND label IS NOT NULL AND split = 'train' AND hi > 0),
mom AS (SELECT segment, count(*) AS n, sum(w) sw, sum(w * hi) / sum(w) m1, sum(w * lo) / sum(w) m2, sum(w * label) / sum(w) my,
  sum(w * hi * hi) / sum(w) AS s11, sum(w * lo * lo) / sum(w) AS s22, sum(w * hi * lo) / sum(w) AS s12,
  sum(w * hi * label) / sum(w) AS s1y, sum(w * lo * label) / sum(w) AS s2y FROM fit GROUP BY segment),
c AS (SELECT segment, n, m1, m2, my, s11 - m1 * m1 AS v11, s22 - m2 * m2 AS v22, s12 - m1 * m2 AS v12, s1y - m1 * my AS c1y, s2y - m2 * my AS c2y FROM mom),
e AS (SELECT segment, n, (c1y * v22 - c2y * v12) / (v11 * v22 - v12 * v12) AS b1, (c2y * v11 - c1y * v12) / (v11 * v22 - v12 * v12) AS b2, m1, m2, my FROM c WHERE n >= 3),
segs AS (SELECT * FROM (VALUES ('small'), ('large')) s(segment)),
terms AS (SELECT * FROM (VALUES ('intercept', 0), ('hi', 1), ('lo', 2)) t(term, ord))
SELECT g.segment, terms.term, CASE terms.ord WHEN 0 THEN e.my - e.b1 * e.m1 - e.b2 * e.m2 WHEN 1 THEN e.b1 ELSE e.b2 END AS estimate,
  coalesce((SELECT count(*) FROM fit WHERE fit.segment = g.segment), 0) AS n_rows
FROM segs g CROSS JOIN terms LEFT JOIN e ON e.segment = g.segment
