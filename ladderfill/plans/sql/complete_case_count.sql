SELECT 'fleet_months' AS table_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_id IS NOT NULL AND fleet_month IS NOT NULL AND received_at IS NOT NULL AND MetersDistanceTraveled IS NOT NULL AND NOT isnan(MetersDistanceTraveled) AND SecondsAccMeterPerSecSquaredGe30 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe35 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe361 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe40 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe45 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe472 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe50 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe30 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe35 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe361 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe40 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe45 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe472 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe50 IS NOT NULL) AS complete,
  count(*) FILTER (WHERE vehicle_id IS NOT NULL AND fleet_month IS NOT NULL AND received_at IS NOT NULL AND MetersDistanceTraveled IS NOT NULL AND NOT isnan(MetersDistanceTraveled) AND SecondsAccMeterPerSecSquaredGe30 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe35 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe361 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe40 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe45 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe472 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe50 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe30 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe35 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe361 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe40 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe45 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe472 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe50 IS NOT NULL) / count(*) AS share FROM fleet_months
UNION ALL
SELECT 'target_fleet', count(*), count(*) FILTER (WHERE vehicle_id IS NOT NULL AND MetersDistanceTraveled IS NOT NULL AND NOT isnan(MetersDistanceTraveled) AND SecondsAccMeterPerSecSquaredGe3 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe35 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe361 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe4 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe45 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe472 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe5 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe3 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe35 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe361 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe4 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe45 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe472 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe5 IS NOT NULL AND tripcount IS NOT NULL AND meanavespeed IS NOT NULL AND NOT isnan(meanavespeed) AND SecondsOverMph75 IS NOT NULL AND SecondsOverMph80 IS NOT NULL AND MetersOverMph75 IS NOT NULL AND NOT isnan(MetersOverMph75) AND MetersOverMph80 IS NOT NULL AND NOT isnan(MetersOverMph80)),
  count(*) FILTER (WHERE vehicle_id IS NOT NULL AND MetersDistanceTraveled IS NOT NULL AND NOT isnan(MetersDistanceTraveled) AND SecondsAccMeterPerSecSquaredGe3 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe35 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe361 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe4 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe45 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe472 IS NOT NULL AND SecondsAccMeterPerSecSquaredGe5 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe3 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe35 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe361 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe4 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe45 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe472 IS NOT NULL AND SecondsBrakeMeterPerSecSquaredGe5 IS NOT NULL AND tripcount IS NOT NULL AND meanavespeed IS NOT NULL AND NOT isnan(meanavespeed) AND SecondsOverMph75 IS NOT NULL AND SecondsOverMph80 IS NOT NULL AND MetersOverMph75 IS NOT NULL AND NOT isnan(MetersOverMph75) AND MetersOverMph80 IS NOT NULL AND NOT isnan(MetersOverMph80)) / count(*) FROM target_fleet
