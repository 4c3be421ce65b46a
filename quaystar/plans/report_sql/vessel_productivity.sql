-- Per vessel with its owner: calls, boxes, productivity and hours.
SELECT v.vessel_name, v.imo, o.ship_owner_name,
  COUNT(DISTINCT f.call_key) AS calls_count,
  CAST(SUM(f.containers_handled) AS BIGINT) AS total_containers,
  CAST(CAST(sign(SUM(CAST(f.vessel_gross_prdvty*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.vessel_gross_prdvty*100 AS HUGEINT))) + COUNT(f.vessel_gross_prdvty)) // NULLIF(2*COUNT(f.vessel_gross_prdvty), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_gross_productivity,
  CAST(CAST(sign(SUM(CAST(f.vessel_net_prdvty*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.vessel_net_prdvty*100 AS HUGEINT))) + COUNT(f.vessel_net_prdvty)) // NULLIF(2*COUNT(f.vessel_net_prdvty), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_net_productivity,
  CAST(CAST(sign(SUM(CAST(f.operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.operation_time*100 AS HUGEINT))) + COUNT(f.operation_time)) // NULLIF(2*COUNT(f.operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_operation_hours,
  CAST(CAST(sign(SUM(CAST(f.berth_operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.berth_operation_time*100 AS HUGEINT))) + COUNT(f.berth_operation_time)) // NULLIF(2*COUNT(f.berth_operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_berth_hours
FROM fact_port_operations f JOIN dim_vessel v ON f.vessel_key = v.vessel_key
LEFT JOIN dim_ship_owner o ON v.ship_owner_key = o.ship_owner_key
GROUP BY v.vessel_key, v.vessel_name, v.imo, o.ship_owner_name
ORDER BY total_containers DESC NULLS FIRST, v.imo
