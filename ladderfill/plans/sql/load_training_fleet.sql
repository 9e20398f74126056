WITH dist AS (SELECT DISTINCT * FROM fleet_months),
latest AS (SELECT vehicle_id, fleet_month, max(received_at) AS mx, count(*) AS versions FROM dist GROUP BY vehicle_id, fleet_month),
top_rows AS (SELECT d.*, l.versions FROM dist d JOIN latest l ON d.vehicle_id = l.vehicle_id AND d.fleet_month = l.fleet_month AND d.received_at = l.mx),
single AS (SELECT vehicle_id, fleet_month FROM top_rows GROUP BY vehicle_id, fleet_month HAVING count(*) = 1),
cur AS (SELECT t.* FROM top_rows t JOIN single s ON t.vehicle_id = s.vehicle_id AND t.fleet_month = s.fleet_month),
rates AS (SELECT vehicle_id, fleet_month, received_at, MetersDistanceTraveled / 1000 AS km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe30 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge30_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe35 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge35_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe361 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge361_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe40 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge40_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe45 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge45_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe472 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge472_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe50 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge50_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe30 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge30_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe35 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge35_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe361 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge361_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe40 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge40_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe45 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge45_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe472 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge472_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe50 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge50_per_1000km, SecondsAccMeterPerSecSquaredGe361 AS rec_acc_ge361, SecondsAccMeterPerSecSquaredGe472 AS rec_acc_ge472, SecondsBrakeMeterPerSecSquaredGe361 AS rec_brake_ge361, SecondsBrakeMeterPerSecSquaredGe472 AS rec_brake_ge472 FROM cur)
SELECT vehicle_id, fleet_month, received_at, km, acc_ge30_per_1000km, acc_ge35_per_1000km, acc_ge361_per_1000km, acc_ge40_per_1000km, acc_ge45_per_1000km, acc_ge472_per_1000km, acc_ge50_per_1000km, brake_ge30_per_1000km, brake_ge35_per_1000km, brake_ge361_per_1000km, brake_ge40_per_1000km, brake_ge45_per_1000km, brake_ge472_per_1000km, brake_ge50_per_1000km FROM rates
