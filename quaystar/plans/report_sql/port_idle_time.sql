-- Per port: mean idle time before and after operations, anchorage hours and calls.
SELECT p.port_name,
  CAST(CAST(sign(SUM(CAST(f.idle_time_before_ops*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.idle_time_before_ops*100 AS HUGEINT))) + COUNT(f.idle_time_before_ops)) // NULLIF(2*COUNT(f.idle_time_before_ops), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_idle_before,
  CAST(CAST(sign(SUM(CAST(f.idle_time_after_ops*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.idle_time_after_ops*100 AS HUGEINT))) + COUNT(f.idle_time_after_ops)) // NULLIF(2*COUNT(f.idle_time_after_ops), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_idle_after,
  CAST(CAST(sign(SUM(CAST(f.anchorage_time_in_hours*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.anchorage_time_in_hours*100 AS HUGEINT))) + COUNT(f.anchorage_time_in_hours)) // NULLIF(2*COUNT(f.anchorage_time_in_hours), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_anchorage_hours,
  COUNT(DISTINCT f.call_key) AS calls
FROM fact_port_operations f JOIN dim_port p ON f.port_key = p.port_key
GROUP BY p.port_name
ORDER BY avg_idle_before DESC NULLS FIRST, p.port_name
