-- Per berth: calls and the spread of berth operation hours.
SELECT b.berth_id,
  COUNT(DISTINCT f.call_key) AS calls,
  CAST(CAST(sign(SUM(CAST(f.berth_operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.berth_operation_time*100 AS HUGEINT))) + COUNT(f.berth_operation_time)) // NULLIF(2*COUNT(f.berth_operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_operation_hours,
  MIN(f.berth_operation_time) AS min_operation_hours,
  MAX(f.berth_operation_time) AS max_operation_hours,
  round(stddev_samp(CAST(f.berth_operation_time AS DOUBLE)), 2) AS stddev_operation_hours
FROM fact_port_operations f JOIN dim_berth b ON f.berth_key = b.berth_key
GROUP BY b.berth_key, b.berth_id
ORDER BY calls DESC, b.berth_id
