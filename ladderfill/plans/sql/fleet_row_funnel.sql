WITH dist AS (SELECT DISTINCT * FROM fleet_months),
latest AS (SELECT vehicle_id, fleet_month, max(received_at) AS mx, count(*) AS versions FROM dist GROUP BY vehicle_id, fleet_month),
top_rows AS (SELECT d.*, l.versions FROM dist d JOIN latest l ON d.vehicle_id = l.vehicle_id AND d.fleet_month = l.fleet_month AND d.received_at = l.mx),
single AS (SELECT vehicle_id, fleet_month FROM top_rows GROUP BY vehicle_id, fleet_month HAVING count(*) = 1),
cur AS (SELECT t.* FROM top_rows t JOIN single s ON t.vehicle_id = s.vehicle_id AND t.fleet_month = s.fleet_month),
counts AS (
  SELECT 'loaded' AS check_name, 1 AS ord, (SELECT count(*) FROM fleet_months) AS n
  UNION ALL SELECT 'current', 2, (SELECT count(*) FROM cur)
  UNION ALL SELECT 'complete', 3, (SELECT count(*) FROM cur WHERE MetersDistanceTraveled IS NOT NULL AND SecondsAccMeterPerSecSquaredGe30 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe35 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe361 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe40 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe45 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe472 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe50 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe30 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe35 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe361 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe40 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe45 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe472 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe50 IS NOT NULL AND NOT isnan(MetersDistanceTraveled))
  UNION ALL SELECT 'distance', 4, (SELECT count(*) FROM cur WHERE MetersDistanceTraveled / 1000 > 100 AND MetersDistanceTraveled / 1000 < 10000))
SELECT check_name AS "check", n, n / (SELECT count(*) FROM fleet_months) AS share FROM counts ORDER BY ord
