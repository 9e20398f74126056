WITH dist AS (SELECT DISTINCT * FROM fleet_months),
latest AS (SELECT vehicle_id, fleet_month, max(received_at) AS mx, count(*) AS versions FROM dist GROUP BY vehicle_id, fleet_month),
top_rows AS (SELECT d.*, l.versions FROM dist d JOIN latest l ON d.vehicle_id = l.vehicle_id AND d.fleet_month = l.fleet_month AND d.received_at = l.mx),
single AS (SELECT vehicle_id, fleet_month FROM top_rows GROUP BY vehicle_id, fleet_month HAVING count(*) = 1),
cur AS (SELECT t.* FROM top_rows t JOIN single s ON t.vehicle_id = s.vehicle_id AND t.fleet_month = s.fleet_month)
SELECT vehicle_id, fleet_month, received_at, versions, MetersDistanceTraveled, SecondsAccMeterPerSecSquaredGe30, SecondsAccMeterPerSecSquaredGe35, SecondsAccMeterPerSecSquaredGe361, SecondsAccMeterPerSecSquaredGe40, SecondsAccMeterPerSecSquaredGe45, SecondsAccMeterPerSecSquaredGe472, SecondsAccMeterPerSecSquaredGe50, SecondsBrakeMeterPerSecSquaredGe30, SecondsBrakeMeterPerSecSquaredGe35, SecondsBrakeMeterPerSecSquaredGe361, SecondsBrakeMeterPerSecSquaredGe40, SecondsBrakeMeterPerSecSquaredGe45, SecondsBrakeMeterPerSecSquaredGe472, SecondsBrakeMeterPerSecSquaredGe50 FROM cur
