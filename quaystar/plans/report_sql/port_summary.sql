-- Per port: calls, vessels, boxes, exact mean hours, delayed rows and delay percentage.
SELECT p.port_name,
  COUNT(DISTINCT f.call_key) AS total_calls,
  COUNT(DISTINCT f.vessel_key) AS unique_vessels,
  CAST(SUM(f.containers_handled) AS BIGINT) AS total_containers,
  CAST(CAST(sign(SUM(CAST(f.berth_operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.berth_operation_time*100 AS HUGEINT))) + COUNT(f.berth_operation_time)) // NULLIF(2*COUNT(f.berth_operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_berth_operation_hours,
  CAST(CAST(sign(SUM(CAST(f.operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.operation_time*100 AS HUGEINT))) + COUNT(f.operation_time)) // NULLIF(2*COUNT(f.operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_total_operation_hours,
  CAST(SUM(CASE WHEN f.status = 'delayed' THEN 1 ELSE 0 END) AS BIGINT) AS delayed_calls,
  CAST(CAST((2*10000*CAST(SUM(CASE WHEN f.status = 'delayed' THEN 1 ELSE 0 END) AS HUGEINT) + COUNT(DISTINCT f.call_key)) // NULLIF(2*COUNT(DISTINCT f.call_key), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS delay_percentage
FROM fact_port_operations f JOIN dim_port p ON f.port_key = p.port_key
GROUP BY p.port_name
ORDER BY total_containers DESC NULLS FIRST, p.port_name
