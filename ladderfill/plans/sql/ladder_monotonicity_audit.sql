WITH x AS (SELECT 'fleet_months' AS table_name, 'acc' AS family, count(*) AS rows, count(*) FILTER (WHERE coalesce(SecondsAccMeterPerSecSquaredGe35 > SecondsAccMeterPerSecSquaredGe30, false) OR coalesce(SecondsAccMeterPerSecSquaredGe361 > SecondsAccMeterPerSecSquaredGe35, false) OR coalesce(SecondsAccMeterPerSecSquaredGe40 > SecondsAccMeterPerSecSquaredGe361, false) OR coalesce(SecondsAccMeterPerSecSquaredGe45 > SecondsAccMeterPerSecSquaredGe40, false) OR coalesce(SecondsAccMeterPerSecSquaredGe472 > SecondsAccMeterPerSecSquaredGe45, false) OR coalesce(SecondsAccMeterPerSecSquaredGe50 > SecondsAccMeterPerSecSquaredGe472, false)) AS violating FROM fleet_months
  UNION ALL SELECT 'fleet_months' AS table_name, 'brake' AS family, count(*) AS rows, count(*) FILTER (WHERE coalesce(SecondsBrakeMeterPerSecSquaredGe35 > SecondsBrakeMeterPerSecSquaredGe30, false) OR coalesce(SecondsBrakeMeterPerSecSquaredGe361 > SecondsBrakeMeterPerSecSquaredGe35, false) OR coalesce(SecondsBrakeMeterPerSecSquaredGe40 > SecondsBrakeMeterPerSecSquaredGe361, false) OR coalesce(SecondsBrakeMeterPerSecSquaredGe45 > SecondsBrakeMeterPerSecSquaredGe40, false) OR coalesce(SecondsBrakeMeterPerSecSquaredGe472 > SecondsBrakeMeterPerSecSquaredGe45, false) OR coalesce(SecondsBrakeMeterPerSecSquaredGe50 > SecondsBrakeMeterPerSecSquaredGe472, false)) AS violating FROM fleet_months
  UNION ALL SELECT 'target_fleet' AS table_name, 'acc' AS family, count(*) AS rows, count(*) FILTER (WHERE coalesce(SecondsAccMeterPerSecSquaredGe35 > SecondsAccMeterPerSecSquaredGe3, false) OR coalesce(SecondsAccMeterPerSecSquaredGe361 > SecondsAccMeterPerSecSquaredGe35, false) OR coalesce(SecondsAccMeterPerSecSquaredGe4 > SecondsAccMeterPerSecSquaredGe361, false) OR coalesce(SecondsAccMeterPerSecSquaredGe45 > SecondsAccMeterPerSecSquaredGe4, false) OR coalesce(SecondsAccMeterPerSecSquaredGe472 > SecondsAccMeterPerSecSquaredGe45, false) OR coalesce(SecondsAccMeterPerSecSquaredGe5 > SecondsAccMeterPerSecSquaredGe472, false)) AS violating FROM target_fleet
  UNION ALL SELECT 'target_fleet' AS table_name, 'brake' AS family, count(*) AS rows, count(*) FILTER (WHERE coalesce(SecondsBrakeMeterPerSecSquaredGe35 > SecondsBrakeMeterPerSecSquaredGe3, false) OR coalesce(SecondsBrakeMeterPerSecSquaredGe361 > SecondsBrakeMeterPerSecSquaredGe35, false) OR coalesce(SecondsBrakeMeterPerSecSquaredGe4 > SecondsBrakeMeterPerSecSquaredGe361, false) OR coalesce(SecondsBrakeMeterPerSecSquaredGe45 > SecondsBrakeMeterPerSecSquaredGe4, false) OR coalesce(SecondsBrakeMeterPerSecSquaredGe472 > SecondsBrakeMeterPerSecSquaredGe45, false) OR coalesce(SecondsBrakeMeterPerSecSquaredGe5 > SecondsBrakeMeterPerSecSquaredGe472, false)) AS violating FROM target_fleet
  UNION ALL SELECT 'archive_spring', 'acc', count(*), count(*) FILTER (WHERE coalesce(secondsaccmeterpersecsquaredge40 > secondsaccmeterpersecsquaredge35, false) OR coalesce(secondsaccmeterpersecsquaredge45 > secondsaccmeterpersecsquaredge40, false) OR coalesce(secondsaccmeterpersecsquaredge50 > secondsaccmeterpersecsquaredge45, false)) FROM archive_spring
  UNION ALL SELECT 'archive_spring', 'brake', count(*), count(*) FILTER (WHERE coalesce(secondsbrakemeterpersecsquaredge40 > secondsbrakemeterpersecsquaredge35, false) OR coalesce(secondsbrakemeterpersecsquaredge45 > secondsbrakemeterpersecsquaredge40, false) OR coalesce(secondsbrakemeterpersecsquaredge50 > secondsbrakemeterpersecsquaredge45, false)) FROM archive_spring
  UNION ALL SELECT 'archive_autumn', 'acc', count(*), count(*) FILTER (WHERE coalesce(secondsaccmeterpersecsquaredge40 > secondsaccmeterpersecsquaredge35, false) OR coalesce(secondsaccmeterpersecsquaredge45 > secondsaccmeterpersecsquaredge40, false) OR coalesce(secondsaccmeterpersecsquaredge50 > secondsaccmeterpersecsquaredge45, false)) FROM archive_autumn
  UNION ALL SELECT 'archive_autumn', 'brake', count(*), count(*) FILTER (WHERE coalesce(secondsbrakemeterpersecsquaredge40 > secondsbrakemeterpersecsquaredge35, false) OR coalesce(secondsbrakemeterpersecsquaredge45 > secondsbrakemeterpersecsquaredge40, false) OR coalesce(secondsbrakemeterpersecsquaredge50 > secondsbrakemeterpersecsquaredge45, false)) FROM archive_autumn)
SELECT table_name, family, rows, violating, CASE WHEN rows > 0 THEN violating / rows END AS share FROM x
