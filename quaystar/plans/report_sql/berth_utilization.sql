-- Per port (the fact's own) and berth: calls, boxes, berth hours and productivity.
SELECT p.port_name, b.berth_id, b.berth_custom_grouping,
  COUNT(DISTINCT f.call_key) AS calls,
  CAST(SUM(f.containers_handled) AS BIGINT) AS containers,
  CAST(CAST(sign(SUM(CAST(f.berth_operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.berth_operation_time*100 AS HUGEINT))) + COUNT(f.berth_operation_time)) // NULLIF(2*COUNT(f.berth_operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_berth_hours,
  CAST(CAST(sign(SUM(CAST(f.berth_prdvty*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.berth_prdvty*100 AS HUGEINT))) + COUNT(f.berth_prdvty)) // NULLIF(2*COUNT(f.berth_prdvty), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_berth_productivity
FROM fact_port_operations f JOIN dim_berth b ON f.berth_key = b.berth_key
JOIN dim_port p ON f.port_key = p.port_key
GROUP BY p.port_name, b.berth_id, b.berth_custom_grouping
ORDER BY containers DESC NULLS FIRST, p.port_name, b.berth_id, b.berth_custom_grouping
