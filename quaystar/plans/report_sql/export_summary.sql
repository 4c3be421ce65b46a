-- One summary row over all facts.
SELECT 'Summary' AS report_type,
  COUNT(DISTINCT call_key) AS total_calls,
  CAST(SUM(containers_handled) AS BIGINT) AS total_containers,
  COUNT(DISTINCT vessel_key) AS unique_vessels,
  COUNT(DISTINCT port_key) AS ports,
  CAST(CAST(sign(SUM(CAST(operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(operation_time*100 AS HUGEINT))) + COUNT(operation_time)) // NULLIF(2*COUNT(operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_operation_hours
FROM fact_port_operations
