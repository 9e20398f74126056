WITH arch AS (SELECT 'spring' AS archive, vin, score_dt, idl, garage_zip, meterstotaldistance, secondsovermph80, metersovermph80, DistancePerTrip, meanavespeed, secondsaccmeterpersecsquaredge35, secondsaccmeterpersecsquaredge40, secondsaccmeterpersecsquaredge45, secondsaccmeterpersecsquaredge50, secondsbrakemeterpersecsquaredge35, secondsbrakemeterpersecsquaredge40, secondsbrakemeterpersecsquaredge45, secondsbrakemeterpersecsquaredge50 FROM archive_spring UNION ALL SELECT 'autumn', vin, score_dt, idl, garage_zip, meterstotaldistance, secondsovermph80, metersovermph80, DistancePerTrip, meanavespeed, secondsaccmeterpersecsquaredge35, secondsaccmeterpersecsquaredge40, secondsaccmeterpersecsquaredge45, secondsaccmeterpersecsquaredge50, secondsbrakemeterpersecsquaredge35, secondsbrakemeterpersecsquaredge40, secondsbrakemeterpersecsquaredge45, secondsbrakemeterpersecsquaredge50 FROM archive_autumn),
ar AS (SELECT *, meterstotaldistance / 1000 AS KMDistanceTraveled, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge35 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe35, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge40 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe40, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge45 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe45, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsaccmeterpersecsquaredge50 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsAccMeterPerSecSquaredGe50, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge35 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe35, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge40 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe40, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge45 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe45, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsbrakemeterpersecsquaredge50 AS DOUBLE) * 1000) / (meterstotaldistance / 1000) END AS PerKMSecondsBrakeMeterPerSecSquaredGe50, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(secondsovermph80 AS DOUBLE)) / (meterstotaldistance / 1000) END AS PerKMSecondsOverMph80, CASE WHEN (meterstotaldistance / 1000) <> 0 THEN (CAST(metersovermph80 AS DOUBLE)) / (meterstotaldistance / 1000) END AS PerKMMetersOverMph80 FROM arch),
en AS (SELECT *, CASE WHEN (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe35 = 0 THEN 'zero' WHEN PerKMSecondsAccMeterPerSecSquaredGe35 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe35) OR PerKMSecondsAccMeterPerSecSquaredGe35 < 0 OR PerKMSecondsAccMeterPerSecSquaredGe40 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe40) THEN 'invalid' WHEN PerKMSecondsAccMeterPerSecSquaredGe35 = PerKMSecondsAccMeterPerSecSquaredGe40 THEN 'match' ELSE 'model' END) = 'zero' THEN 0.0 WHEN (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe35 = 0 THEN 'zero' WHEN PerKMSecondsAccMeterPerSecSquaredGe35 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe35) OR PerKMSecondsAccMeterPerSecSquaredGe35 < 0 OR PerKMSecondsAccMeterPerSecSquaredGe40 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe40) THEN 'invalid' WHEN PerKMSecondsAccMeterPerSecSquaredGe35 = PerKMSecondsAccMeterPerSecSquaredGe40 THEN 'match' ELSE 'model' END) = 'match' THEN PerKMSecondsAccMeterPerSecSquaredGe35 WHEN (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe35 = 0 THEN 'zero' WHEN PerKMSecondsAccMeterPerSecSquaredGe35 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe35) OR PerKMSecondsAccMeterPerSecSquaredGe35 < 0 OR PerKMSecondsAccMeterPerSecSquaredGe40 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe40) THEN 'invalid' WHEN PerKMSecondsAccMeterPerSecSquaredGe35 = PerKMSecondsAccMeterPerSecSquaredGe40 THEN 'match' ELSE 'model' END) = 'model' THEN CASE WHEN (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe35 <= (SELECT cut FROM imputation_models WHERE model_key = 'acc_ge361/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge361/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge361/small') * PerKMSecondsAccMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge361/small') * PerKMSecondsAccMeterPerSecSquaredGe40 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge361/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge361/large') * PerKMSecondsAccMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge361/large') * PerKMSecondsAccMeterPerSecSquaredGe40 END) < PerKMSecondsAccMeterPerSecSquaredGe40 THEN PerKMSecondsAccMeterPerSecSquaredGe40 WHEN (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe35 <= (SELECT cut FROM imputation_models WHERE model_key = 'acc_ge361/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge361/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge361/small') * PerKMSecondsAccMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge361/small') * PerKMSecondsAccMeterPerSecSquaredGe40 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge361/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge361/large') * PerKMSecondsAccMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge361/large') * PerKMSecondsAccMeterPerSecSquaredGe40 END) > PerKMSecondsAccMeterPerSecSquaredGe35 THEN PerKMSecondsAccMeterPerSecSquaredGe35 ELSE (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe35 <= (SELECT cut FROM imputation_models WHERE model_key = 'acc_ge361/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge361/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge361/small') * PerKMSecondsAccMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge361/small') * PerKMSecondsAccMeterPerSecSquaredGe40 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge361/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge361/large') * PerKMSecondsAccMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge361/large') * PerKMSecondsAccMeterPerSecSquaredGe40 END) END END AS PerKMSecondsAccMeterPerSecSquaredGe361, CASE WHEN (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe45 = 0 THEN 'zero' WHEN PerKMSecondsAccMeterPerSecSquaredGe45 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe45) OR PerKMSecondsAccMeterPerSecSquaredGe45 < 0 OR PerKMSecondsAccMeterPerSecSquaredGe50 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe50) THEN 'invalid' WHEN PerKMSecondsAccMeterPerSecSquaredGe45 = PerKMSecondsAccMeterPerSecSquaredGe50 THEN 'match' ELSE 'model' END) = 'zero' THEN 0.0 WHEN (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe45 = 0 THEN 'zero' WHEN PerKMSecondsAccMeterPerSecSquaredGe45 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe45) OR PerKMSecondsAccMeterPerSecSquaredGe45 < 0 OR PerKMSecondsAccMeterPerSecSquaredGe50 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe50) THEN 'invalid' WHEN PerKMSecondsAccMeterPerSecSquaredGe45 = PerKMSecondsAccMeterPerSecSquaredGe50 THEN 'match' ELSE 'model' END) = 'match' THEN PerKMSecondsAccMeterPerSecSquaredGe45 WHEN (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe45 = 0 THEN 'zero' WHEN PerKMSecondsAccMeterPerSecSquaredGe45 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe45) OR PerKMSecondsAccMeterPerSecSquaredGe45 < 0 OR PerKMSecondsAccMeterPerSecSquaredGe50 IS NULL OR isnan(PerKMSecondsAccMeterPerSecSquaredGe50) THEN 'invalid' WHEN PerKMSecondsAccMeterPerSecSquaredGe45 = PerKMSecondsAccMeterPerSecSquaredGe50 THEN 'match' ELSE 'model' END) = 'model' THEN CASE WHEN (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe50 <= (SELECT cut FROM imputation_models WHERE model_key = 'acc_ge472/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge472/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge472/small') * PerKMSecondsAccMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge472/small') * PerKMSecondsAccMeterPerSecSquaredGe50 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge472/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge472/large') * PerKMSecondsAccMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge472/large') * PerKMSecondsAccMeterPerSecSquaredGe50 END) < PerKMSecondsAccMeterPerSecSquaredGe50 THEN PerKMSecondsAccMeterPerSecSquaredGe50 WHEN (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe50 <= (SELECT cut FROM imputation_models WHERE model_key = 'acc_ge472/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge472/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge472/small') * PerKMSecondsAccMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge472/small') * PerKMSecondsAccMeterPerSecSquaredGe50 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge472/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge472/large') * PerKMSecondsAccMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge472/large') * PerKMSecondsAccMeterPerSecSquaredGe50 END) > PerKMSecondsAccMeterPerSecSquaredGe45 THEN PerKMSecondsAccMeterPerSecSquaredGe45 ELSE (CASE WHEN PerKMSecondsAccMeterPerSecSquaredGe50 <= (SELECT cut FROM imputation_models WHERE model_key = 'acc_ge472/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge472/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge472/small') * PerKMSecondsAccMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge472/small') * PerKMSecondsAccMeterPerSecSquaredGe50 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'acc_ge472/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'acc_ge472/large') * PerKMSecondsAccMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'acc_ge472/large') * PerKMSecondsAccMeterPerSecSquaredGe50 END) END END AS PerKMSecondsAccMeterPerSecSquaredGe472, CASE WHEN (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 = 0 THEN 'zero' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe35) OR PerKMSecondsBrakeMeterPerSecSquaredGe35 < 0 OR PerKMSecondsBrakeMeterPerSecSquaredGe40 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe40) THEN 'invalid' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 = PerKMSecondsBrakeMeterPerSecSquaredGe40 THEN 'match' ELSE 'model' END) = 'zero' THEN 0.0 WHEN (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 = 0 THEN 'zero' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe35) OR PerKMSecondsBrakeMeterPerSecSquaredGe35 < 0 OR PerKMSecondsBrakeMeterPerSecSquaredGe40 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe40) THEN 'invalid' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 = PerKMSecondsBrakeMeterPerSecSquaredGe40 THEN 'match' ELSE 'model' END) = 'match' THEN PerKMSecondsBrakeMeterPerSecSquaredGe35 WHEN (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 = 0 THEN 'zero' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe35) OR PerKMSecondsBrakeMeterPerSecSquaredGe35 < 0 OR PerKMSecondsBrakeMeterPerSecSquaredGe40 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe40) THEN 'invalid' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 = PerKMSecondsBrakeMeterPerSecSquaredGe40 THEN 'match' ELSE 'model' END) = 'model' THEN CASE WHEN (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 <= (SELECT cut FROM imputation_models WHERE model_key = 'brake_ge361/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge361/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge361/small') * PerKMSecondsBrakeMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge361/small') * PerKMSecondsBrakeMeterPerSecSquaredGe40 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge361/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge361/large') * PerKMSecondsBrakeMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge361/large') * PerKMSecondsBrakeMeterPerSecSquaredGe40 END) < PerKMSecondsBrakeMeterPerSecSquaredGe40 THEN PerKMSecondsBrakeMeterPerSecSquaredGe40 WHEN (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 <= (SELECT cut FROM imputation_models WHERE model_key = 'brake_ge361/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge361/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge361/small') * PerKMSecondsBrakeMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge361/small') * PerKMSecondsBrakeMeterPerSecSquaredGe40 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge361/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge361/large') * PerKMSecondsBrakeMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge361/large') * PerKMSecondsBrakeMeterPerSecSquaredGe40 END) > PerKMSecondsBrakeMeterPerSecSquaredGe35 THEN PerKMSecondsBrakeMeterPerSecSquaredGe35 ELSE (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe35 <= (SELECT cut FROM imputation_models WHERE model_key = 'brake_ge361/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge361/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge361/small') * PerKMSecondsBrakeMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge361/small') * PerKMSecondsBrakeMeterPerSecSquaredGe40 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge361/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge361/large') * PerKMSecondsBrakeMeterPerSecSquaredGe35 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge361/large') * PerKMSecondsBrakeMeterPerSecSquaredGe40 END) END END AS PerKMSecondsBrakeMeterPerSecSquaredGe361, CASE WHEN (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 = 0 THEN 'zero' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe45) OR PerKMSecondsBrakeMeterPerSecSquaredGe45 < 0 OR PerKMSecondsBrakeMeterPerSecSquaredGe50 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe50) THEN 'invalid' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 = PerKMSecondsBrakeMeterPerSecSquaredGe50 THEN 'match' ELSE 'model' END) = 'zero' THEN 0.0 WHEN (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 = 0 THEN 'zero' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe45) OR PerKMSecondsBrakeMeterPerSecSquaredGe45 < 0 OR PerKMSecondsBrakeMeterPerSecSquaredGe50 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe50) THEN 'invalid' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 = PerKMSecondsBrakeMeterPerSecSquaredGe50 THEN 'match' ELSE 'model' END) = 'match' THEN PerKMSecondsBrakeMeterPerSecSquaredGe45 WHEN (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 = 0 THEN 'zero' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe45) OR PerKMSecondsBrakeMeterPerSecSquaredGe45 < 0 OR PerKMSecondsBrakeMeterPerSecSquaredGe50 IS NULL OR isnan(PerKMSecondsBrakeMeterPerSecSquaredGe50) THEN 'invalid' WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 = PerKMSecondsBrakeMeterPerSecSquaredGe50 THEN 'match' ELSE 'model' END) = 'model' THEN CASE WHEN (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 <= (SELECT cut FROM imputation_models WHERE model_key = 'brake_ge472/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge472/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge472/small') * PerKMSecondsBrakeMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge472/small') * PerKMSecondsBrakeMeterPerSecSquaredGe50 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge472/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge472/large') * PerKMSecondsBrakeMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge472/large') * PerKMSecondsBrakeMeterPerSecSquaredGe50 END) < PerKMSecondsBrakeMeterPerSecSquaredGe50 THEN PerKMSecondsBrakeMeterPerSecSquaredGe50 WHEN (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 <= (SELECT cut FROM imputation_models WHERE model_key = 'brake_ge472/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge472/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge472/small') * PerKMSecondsBrakeMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge472/small') * PerKMSecondsBrakeMeterPerSecSquaredGe50 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge472/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge472/large') * PerKMSecondsBrakeMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge472/large') * PerKMSecondsBrakeMeterPerSecSquaredGe50 END) > PerKMSecondsBrakeMeterPerSecSquaredGe45 THEN PerKMSecondsBrakeMeterPerSecSquaredGe45 ELSE (CASE WHEN PerKMSecondsBrakeMeterPerSecSquaredGe45 <= (SELECT cut FROM imputation_models WHERE model_key = 'brake_ge472/small') THEN (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge472/small') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge472/small') * PerKMSecondsBrakeMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge472/small') * PerKMSecondsBrakeMeterPerSecSquaredGe50 ELSE (SELECT intercept FROM imputation_models WHERE model_key = 'brake_ge472/large') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'brake_ge472/large') * PerKMSecondsBrakeMeterPerSecSquaredGe45 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'brake_ge472/large') * PerKMSecondsBrakeMeterPerSecSquaredGe50 END) END END AS PerKMSecondsBrakeMeterPerSecSquaredGe472,
  (SELECT intercept FROM imputation_models WHERE model_key = 'seconds_over75/all') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'seconds_over75/all') * PerKMSecondsOverMph80 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'seconds_over75/all') * CAST(DistancePerTrip AS DOUBLE) + (SELECT coefficients[3] FROM imputation_models WHERE model_key = 'seconds_over75/all') * CAST(meanavespeed AS DOUBLE) AS PerKMSecondsOverMph75, (SELECT intercept FROM imputation_models WHERE model_key = 'meters_over75/all') + (SELECT coefficients[1] FROM imputation_models WHERE model_key = 'meters_over75/all') * PerKMMetersOverMph80 + (SELECT coefficients[2] FROM imputation_models WHERE model_key = 'meters_over75/all') * CAST(DistancePerTrip AS DOUBLE) + (SELECT coefficients[3] FROM imputation_models WHERE model_key = 'meters_over75/all') * CAST(meanavespeed AS DOUBLE) AS PerKMMetersOverMph75 FROM ar)
SELECT vin, score_dt, idl, garage_zip, KMDistanceTraveled, PerKMSecondsAccMeterPerSecSquaredGe35, PerKMSecondsAccMeterPerSecSquaredGe40, PerKMSecondsAccMeterPerSecSquaredGe45, PerKMSecondsAccMeterPerSecSquaredGe50, PerKMSecondsBrakeMeterPerSecSquaredGe35, PerKMSecondsBrakeMeterPerSecSquaredGe40, PerKMSecondsBrakeMeterPerSecSquaredGe45, PerKMSecondsBrakeMeterPerSecSquaredGe50, PerKMSecondsOverMph80, PerKMMetersOverMph80,
  PerKMSecondsAccMeterPerSecSquaredGe361, PerKMSecondsAccMeterPerSecSquaredGe472, PerKMSecondsBrakeMeterPerSecSquaredGe361, PerKMSecondsBrakeMeterPerSecSquaredGe472,
  PerKMSecondsOverMph75, PerKMMetersOverMph75,
  PerKMSecondsAccMeterPerSecSquaredGe361 * KMDistanceTraveled / 1000 AS secondsaccmeterpersecsquaredge361,
  PerKMSecondsBrakeMeterPerSecSquaredGe361 * KMDistanceTraveled / 1000 AS secondsbrakemeterpersecsquaredge361,
  PerKMSecondsAccMeterPerSecSquaredGe472 * KMDistanceTraveled / 1000 AS secondsaccmeterpersecsquaredge472,
  PerKMSecondsBrakeMeterPerSecSquaredGe472 * KMDistanceTraveled / 1000 AS secondsbrakemeterpersecsquaredge472,
  PerKMSecondsOverMph75 * KMDistanceTraveled AS secondsovermph75, PerKMMetersOverMph75 * KMDistanceTraveled AS metersovermph75
FROM en
