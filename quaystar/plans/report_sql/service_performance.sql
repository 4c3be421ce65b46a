-- Per liner service, facts without a known service as one NULL group.
SELECT s.service_name,
  COUNT(DISTINCT f.call_key) AS total_calls,
  COUNT(DISTINCT f.vessel_key) AS unique_vessels,
  CAST(SUM(f.containers_handled) AS BIGINT) AS total_containers,
  CAST(CAST(sign(SUM(CAST(f.operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.operation_time*100 AS HUGEINT))) + COUNT(f.operation_time)) // NULLIF(2*COUNT(f.operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_operation_hours,
  CAST(CAST(sign(SUM(CAST(f.berth_prdvty*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.berth_prdvty*100 AS HUGEINT))) + COUNT(f.berth_prdvty)) // NULLIF(2*COUNT(f.berth_prdvty), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_berth_productivity,
  CAST(SUM(CASE WHEN f.status = 'delayed' THEN 1 ELSE 0 END) AS BIGINT) AS delayed_calls
FROM fact_port_operations f LEFT JOIN dim_service s ON f.service_key = s.service_key
GROUP BY s.service_key, s.service_id, s.service_name
ORDER BY total_containers DESC NULLS FIRST, s.service_id NULLS LAST
