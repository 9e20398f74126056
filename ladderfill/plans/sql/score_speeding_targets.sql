WITH arch AS (SELECT 'spring' AS archive, vin, score_dt, idl, garage_zip, meterstotaldistance, secondsovermph80, metersovermph80, DistancePerTrip, meanavespeed, secondsaccmeterpersecsquaredge35, secondsaccmeterpersecsquaredge40, secondsaccmeterpersecsquaredge45, secondsaccmeterpersecsquaredge50, secondsbrakemeterpersecsquaredge35, secondsbrakemeterpersecsquaredge40, secondsbrakemeterpersecsquaredge45, secondsbrakemeterpersecsquaredge50 FROM archive_spring UNION ALL SELECT 'autumn', vin, score_dt, idl, garage_zip, meterstotaldistance, secondsovermph80, metersovermph80, DistancePerTrip, meanavespeed, secondsaccmeterpersecsquaredge35, secondsaccmeterpersecsquaredge40, secondsaccmeterpersecsquaredge45, secondsaccmeterpersecsquaredge50, secondsbrakemeterpersecsquaredge35, secondsbrakemeterpersecsquaredge40, secondsbrakemeterpersecsquaredge45, secondsbrakemeterpersecsquaredge50 FROM archive_autumn),
ar AS (SELECT *, meterstotaldistance / 1000 AS KMDistanceTraveled, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge35 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe35, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge40 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe40, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge45 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe45, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge50 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe50, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge35 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe35, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge40 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe40, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge45 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe45, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge50 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe50, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsovermph80 AS DOUBLE)) / (meterstotaldistance / 1000) END AS PerKMSecondsOverMph80, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(metersovermph80 AS DOUBLE)) / (meterstotaldistance / 1000) END AS PerKMMetersOverMph80 FROM arch),
m AS (SELECT target, intercept, coefficients FROM imputation_models WHERE segment = 'all'),
sest AS (SELECT ar.archive, ar.vin, ar.score_dt, m.target, ar.KMDistanceTraveled AS km,
  m.intercept + m.coefficients[1] * (CASE m.target WHEN 'seconds_over75' THEN PerKMSecondsOverMph80 ELSE PerKMMetersOverMph80 END)
  + m.coefficients[2] * CAST(DistancePerTrip AS DOUBLE) + m.coefficients[3] * CAST(meanavespeed AS DOUBLE) AS estimate_rate,
  CASE m.target WHEN 'seconds_over75' THEN CAST(secondsovermph80 AS DOUBLE) ELSE metersovermph80 END AS recorded80
  FROM ar CROSS JOIN m)
SELECT archive, vin, score_dt, target, estimate_rate, estimate_rate * km AS estimate_total FROM sest
