WITH arch AS (SELECT 'spring' AS archive, vin, score_dt, idl, garage_zip, meterstotaldistance, secondsovermph80, metersovermph80, DistancePerTrip, meanavespeed, secondsaccmeterpersecsquaredge35, secondsaccmeterpersecsquaredge40, secondsaccmeterpersecsquaredge45, secondsaccmeterpersecsquaredge50, secondsbrakemeterpersecsquaredge35, secondsbrakemeterpersecsquaredge40, secondsbrakemeterpersecsquaredge45, secondsbrakemeterpersecsquaredge50 FROM archive_spring UNION ALL SELECT 'autumn', vin, score_dt, idl, garage_zip, meterstotaldistance, secondsovermph80, metersovermph80, DistancePerTrip, meanavespeed, secondsaccmeterpersecsquaredge35, secondsaccmeterpersecsquaredge40, secondsaccmeterpersecsquaredge45, secondsaccmeterpersecsquaredge50, secondsbrakemeterpersecsquaredge35, secondsbrakemeterpersecsquaredge40, secondsbrakemeterpersecsquaredge45, secondsbrakemeterpersecsquaredge50 FROM archive_autumn),
ar AS (SELECT *, meterstotaldistance / 1000 AS KMDistanceTraveled, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge35 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe35, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge40 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe40, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge45 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe45, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge50 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe50, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge35 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe35, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge40 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe40, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge45 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe45, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge50 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe50, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsovermph80 AS DOUBLE)) / (meterstotaldistance / 1000) END AS PerKMSecondsOverMph80, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(metersovermph80 AS DOUBLE)) / (meterstotaldistance / 1000) END AS PerKMMetersOverMph80 FROM arch),
along AS (SELECT archive, vin, score_dt, KMDistanceTraveled AS km, 'acc_ge361' AS target, PerKMSecondsAccMeterPerSecSquaredGe35 AS hi, PerKMSecondsAccMeterPerSecSquaredGe40 AS lo, 'acc_ge35_per_1000km' AS hi_name FROM ar
  UNION ALL SELECT archive, vin, score_dt, KMDistanceTraveled AS km, 'acc_ge472' AS target, PerKMSecondsAccMeterPerSecSquaredGe45 AS hi, PerKMSecondsAccMeterPerSecSquaredGe50 AS lo, 'acc_ge45_per_1000km' AS hi_name FROM ar
  UNION ALL SELECT archive, vin, score_dt, KMDistanceTraveled AS km, 'brake_ge361' AS target, PerKMSecondsBrakeMeterPerSecSquaredGe35 AS hi, PerKMSecondsBrakeMeterPerSecSquaredGe40 AS lo, 'brake_ge35_per_1000km' AS hi_name FROM ar
  UNION ALL SELECT archive, vin, score_dt, KMDistanceTraveled AS km, 'brake_ge472' AS target, PerKMSecondsBrakeMeterPerSecSquaredGe45 AS hi, PerKMSecondsBrakeMeterPerSecSquaredGe50 AS lo, 'brake_ge45_per_1000km' AS hi_name FROM ar),
reg AS (SELECT *, CASE WHEN hi = 0 THEN 'zero' WHEN hi IS NULL OR isnan(hi) OR hi < 0 OR lo IS NULL OR isnan(lo) THEN 'invalid' WHEN hi = lo THEN 'match' ELSE 'model' END AS regime FROM along),
ms AS (SELECT target, split_feature, cut FROM imputation_models WHERE segment = 'small'),
seg AS (SELECT r.*, CASE WHEN (CASE WHEN ms.split_feature = r.hi_name THEN r.hi ELSE r.lo END) <= ms.cut THEN 'small' ELSE 'large' END AS mseg FROM reg r JOIN ms ON ms.target = r.target),
pred AS (SELECT s.*, m.intercept + m.coefficients[1] * s.hi + m.coefficients[2] * s.lo AS p FROM seg s JOIN imputation_models m ON m.target = s.target AND m.segment = s.mseg),
est AS (SELECT *, CASE WHEN regime = 'zero' THEN 0.0 WHEN regime = 'match' THEN hi WHEN regime = 'model' THEN CASE WHEN p < lo THEN lo WHEN p > hi THEN hi ELSE p END END AS estimate_rate FROM pred)
SELECT target, count(*) AS n_rows, count(*) FILTER (WHERE regime = 'zero') / count(*) AS zero_share,
  count(*) FILTER (WHERE regime = 'match') / count(*) AS match_share, count(*) FILTER (WHERE regime = 'invalid') / count(*) AS invalid_share,
  CASE WHEN count(*) FILTER (WHERE regime = 'model') > 0 THEN count(*) FILTER (WHERE regime = 'model' AND mseg = 'small') / count(*) FILTER (WHERE regime = 'model') END AS small_share,
  CASE WHEN count(*) FILTER (WHERE regime = 'model') > 0 THEN count(*) FILTER (WHERE regime = 'model' AND mseg = 'large') / count(*) FILTER (WHERE regime = 'model') END AS large_share,
  CASE WHEN count(*) FILTER (WHERE regime = 'model') > 0 THEN count(*) FILTER (WHERE regime = 'model' AND (p > hi OR p < lo)) / count(*) FILTER (WHERE regime = 'model') END AS out_of_range_share
FROM est GROUP BY target
