-- Per named ship owner: fleet seen, calls, boxes, hours and delay weight.
SELECT o.ship_owner_name, o.ship_owner_group,
  COUNT(DISTINCT f.vessel_key) AS fleet_size,
  COUNT(DISTINCT f.call_key) AS total_calls,
  CAST(SUM(f.containers_handled) AS BIGINT) AS total_containers,
  CAST(CAST(sign(SUM(CAST(f.operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.operation_time*100 AS HUGEINT))) + COUNT(f.operation_time)) // NULLIF(2*COUNT(f.operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_operation_hours,
  CAST(CAST(sign(SUM(CAST(f.delay_weight*10000 AS HUGEINT))) * ((2*abs(SUM(CAST(f.delay_weight*10000 AS HUGEINT))) + COUNT(f.delay_weight)) // NULLIF(2*COUNT(f.delay_weight), 0)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4)) AS avg_delay_weight
FROM fact_port_operations f JOIN dim_vessel v ON f.vessel_key = v.vessel_key
JOIN dim_ship_owner o ON v.ship_owner_key = o.ship_owner_key
WHERE o.ship_owner_name IS NOT NULL
GROUP BY o.ship_owner_key, o.ship_owner_id, o.ship_owner_name, o.ship_owner_group
ORDER BY total_containers DESC NULLS FIRST, o.ship_owner_id
