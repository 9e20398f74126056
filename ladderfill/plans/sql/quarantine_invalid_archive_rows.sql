WITH arch AS (SELECT 'spring' AS archive, vin, score_dt, idl, garage_zip, meterstotaldistance, secondsovermph80, metersovermph80, DistancePerTrip, meanavespeed, secondsaccmeterpersecsquaredge35, secondsaccmeterpersecsquaredge40, secondsaccmeterpersecsquaredge45, secondsaccmeterpersecsquaredge50, secondsbrakemeterpersecsquaredge35, secondsbrakemeterpersecsquaredge40, secondsbrakemeterpersecsquaredge45, secondsbrakemeterpersecsquaredge50 FROM archive_spring UNION ALL SELECT 'autumn', vin, score_dt, idl, garage_zip, meterstotaldistance, secondsovermph80, metersovermph80, DistancePerTrip, meanavespeed, secondsaccmeterpersecsquaredge35, secondsaccmeterpersecsquaredge40, secondsaccmeterpersecsquaredge45, secondsaccmeterpersecsquaredge50, secondsbrakemeterpersecsquaredge35, secondsbrakemeterpersecsquaredge40, secondsbrakemeterpersecsquaredge45, secondsbrakemeterpersecsquaredge50 FROM archive_autumn),
ar AS (SELECT *, meterstotaldistance / 1000 AS KMDistanceTraveled, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge35 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe35, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge40 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe40, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge45 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe45, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge50 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe50, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge35 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe35, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge40 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe40, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge45 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe45, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge50 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe50, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsovermph80 AS DOUBLE)) / (meterstotaldistance / 1000) END AS PerKMSecondsOverMph80, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(metersovermph80 AS DOUBLE)) / (meterstotaldistance / 1000) END AS PerKMMetersOverMph80 FROM arch),
along AS (SELECT archive, vin, score_dt, KMDistanceTraveled AS km, 'acc_ge361' AS target, PerKMSecondsAccMeterPerSecSquaredGe35 AS hi, PerKMSecondsAccMeterPerSecSquaredGe40 AS lo, 'acc_ge35_per_1000km' AS hi_name FROM ar
  UNION ALL SELECT archive, vin, score_dt, KMDistanceTraveled AS km, 'acc_ge472' AS target, PerKMSecondsAccMeterPerSecSquaredGe45 AS hi, PerKMSecondsAccMeterPerSecSquaredGe50 AS lo, 'acc_ge45_per_1000km' AS hi_name FROM ar
  UNION ALL SELECT archive, vin, score_dt, KMDistanceTraveled AS km, 'brake_ge361' AS target, PerKMSecondsBrakeMeterPerSecSquaredGe35 AS hi, PerKMSecondsBrakeMeterPerSecSquaredGe40 AS lo, 'brake_ge35_per_1000km' AS hi_name FROM ar
  UNION ALL SELECT archive, vin, score_dt, KMDistanceTraveled AS km, 'brake_ge472' AS target, PerKMSecondsBrakeMeterPerSecSquaredGe45 AS hi, PerKMSecondsBrakeMeterPerSecSquaredGe50 AS lo, 'brake_ge45_per_1000km' AS hi_name FROM ar)
SELECT archive, vin, score_dt, target, CASE WHEN hi IS NULL OR isnan(hi) THEN 'hi_missing' WHEN hi < 0 THEN 'hi_negative' ELSE 'lo_missing' END AS reason
FROM along WHERE hi IS NULL OR isnan(hi) OR hi < 0 OR (hi > 0 AND (lo IS NULL OR isnan(lo)))
