WITH dist AS (SELECT DISTINCT * FROM fleet_months),
latest AS (SELECT vehicle_id, fleet_month, max(received_at) AS mx, count(*) AS versions FROM dist GROUP BY vehicle_id, fleet_month),
top_rows AS (SELECT d.*, l.versions FROM dist d JOIN latest l ON d.vehicle_id = l.vehicle_id AND d.fleet_month = l.fleet_month AND d.received_at = l.mx),
single AS (SELECT vehicle_id, fleet_month FROM top_rows GROUP BY vehicle_id, fleet_month HAVING count(*) = 1),
cur AS (SELECT t.* FROM top_rows t JOIN single s ON t.vehicle_id = s.vehicle_id AND t.fleet_month = s.fleet_month),
rates AS (SELECT vehicle_id, fleet_month, received_at, MetersDistanceTraveled / 1000 AS km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe30 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge30_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe35 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge35_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe361 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge361_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe40 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge40_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe45 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge45_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe472 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge472_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsAccMeterPerSecSquaredGe50 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS acc_ge50_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe30 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge30_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe35 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge35_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe361 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge361_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe40 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge40_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe45 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge45_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe472 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge472_per_1000km, CASE WHEN (MetersDistanceTraveled / 1000) <> 0 THEN (CAST(SecondsBrakeMeterPerSecSquaredGe50 AS DOUBLE) * 1000) / (MetersDistanceTraveled / 1000) END AS brake_ge50_per_1000km, SecondsAccMeterPerSecSquaredGe361 AS rec_acc_ge361, SecondsAccMeterPerSecSquaredGe472 AS rec_acc_ge472, SecondsBrakeMeterPerSecSquaredGe361 AS rec_brake_ge361, SecondsBrakeMeterPerSecSquaredGe472 AS rec_brake_ge472 FROM cur),
clean AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5('100:' || CAST(vehicle_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 70 THEN 'train' ELSE 'test' END AS split FROM rates WHERE km > 100 AND km < 10000),
raw_vals AS (SELECT 'acc_ge35_per_1000km' AS series, acc_ge35_per_1000km AS v FROM clean
  UNION ALL SELECT 'acc_ge361_per_1000km' AS series, acc_ge361_per_1000km AS v FROM clean
  UNION ALL SELECT 'acc_ge40_per_1000km' AS series, acc_ge40_per_1000km AS v FROM clean
  UNION ALL SELECT 'acc_ge45_per_1000km' AS series, acc_ge45_per_1000km AS v FROM clean
  UNION ALL SELECT 'acc_ge472_per_1000km' AS series, acc_ge472_per_1000km AS v FROM clean
  UNION ALL SELECT 'acc_ge50_per_1000km' AS series, acc_ge50_per_1000km AS v FROM clean
  UNION ALL SELECT 'brake_ge35_per_1000km' AS series, brake_ge35_per_1000km AS v FROM clean
  UNION ALL SELECT 'brake_ge361_per_1000km' AS series, brake_ge361_per_1000km AS v FROM clean
  UNION ALL SELECT 'brake_ge40_per_1000km' AS series, brake_ge40_per_1000km AS v FROM clean
  UNION ALL SELECT 'brake_ge45_per_1000km' AS series, brake_ge45_per_1000km AS v FROM clean
  UNION ALL SELECT 'brake_ge472_per_1000km' AS series, brake_ge472_per_1000km AS v FROM clean
  UNION ALL SELECT 'brake_ge50_per_1000km' AS series, brake_ge50_per_1000km AS v FROM clean),
vals AS (SELECT series, v FROM raw_vals WHERE v IS NOT NULL AND NOT isnan(v)),
st AS (SELECT series, min(v) AS mn, max(v) AS mx FROM vals GROUP BY series),
b AS (SELECT vals.series, CASE WHEN st.mx = st.mn THEN 1 ELSE least(CAST(floor((vals.v - st.mn) / ((st.mx - st.mn) / CAST(50 AS DOUBLE))) AS BIGINT) + 1, 50) END AS bin
  FROM vals JOIN st ON st.series = vals.series),
cnt AS (SELECT series, bin, count(*) AS n FROM b GROUP BY series, bin),
grid AS (SELECT series, mn, mx, unnest(range(1, CASE WHEN mx = mn THEN 1 ELSE 50 END + 1)) AS bin FROM st)
SELECT g.series, CAST(g.bin AS INTEGER) AS bin, g.mn + CAST(g.bin - 1 AS DOUBLE) * ((g.mx - g.mn) / CAST(50 AS DOUBLE)) AS low,
  g.mn + CAST(g.bin AS DOUBLE) * ((g.mx - g.mn) / CAST(50 AS DOUBLE)) AS high, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN cnt c ON c.series = g.series AND c.bin = g.bin
