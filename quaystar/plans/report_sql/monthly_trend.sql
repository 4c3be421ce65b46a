-- Per arrival year and month: calls, boxes, hours and delays.
SELECT d.year, d.month,
  COUNT(DISTINCT f.call_key) AS calls,
  CAST(SUM(f.containers_handled) AS BIGINT) AS containers,
  CAST(CAST(sign(SUM(CAST(f.operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.operation_time*100 AS HUGEINT))) + COUNT(f.operation_time)) // NULLIF(2*COUNT(f.operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_operation_hours,
  CAST(SUM(CASE WHEN f.status = 'delayed' THEN 1 ELSE 0 END) AS BIGINT) AS delayed_calls
FROM fact_port_operations f JOIN dim_date d ON f.arrival_date_key = d.date_key
GROUP BY d.year, d.month
ORDER BY d.year DESC NULLS FIRST, d.month DESC NULLS FIRST
