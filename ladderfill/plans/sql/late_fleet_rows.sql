WITH d AS (SELECT DISTINCT * FROM fleet_months),
x AS (SELECT *, (epoch(received_at) - CAST(date_diff('day', DATE '1970-01-01', CAST(fleet_month + INTERVAL 1 MONTH AS DATE)) AS DOUBLE) * 86400) / 86400 AS delay FROM d),
k AS (SELECT vehicle_id, fleet_month, count(*) AS versions FROM d GROUP BY ALL)
SELECT x.fleet_month, count(*) AS rows, count(*) FILTER (WHERE delay >= 7) AS late_7d, count(*) FILTER (WHERE delay >= 30) AS late_30d,
  (SELECT count(*) FROM k WHERE k.fleet_month = x.fleet_month AND versions > 1) AS restated_keys, max(delay) AS max_delay_days
FROM x GROUP BY x.fleet_month
