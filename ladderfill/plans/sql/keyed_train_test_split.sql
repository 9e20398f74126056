WITH ids AS (SELECT DISTINCT 'fleet_months' AS fleet, vehicle_id FROM fleet_months UNION ALL SELECT DISTINCT 'target_fleet', vehicle_id FROM target_fleet),
b AS (SELECT fleet, vehicle_id, CAST(CAST(('0x' || substr(md5('100:' || CAST(vehicle_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket FROM ids)
SELECT fleet, vehicle_id, bucket, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split FROM b
