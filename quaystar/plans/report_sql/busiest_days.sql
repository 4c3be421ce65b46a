-- The 20 arrival dates with the most calls.
SELECT d.full_date,
  COUNT(DISTINCT f.call_key) AS calls,
  CAST(SUM(f.containers_handled) AS BIGINT) AS containers,
  CAST(CAST(sign(SUM(CAST(f.operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.operation_time*100 AS HUGEINT))) + COUNT(f.operation_time)) // NULLIF(2*COUNT(f.operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_operation_hours
FROM fact_port_operations f JOIN dim_date d ON f.arrival_date_key = d.date_key
GROUP BY d.full_date
ORDER BY calls DESC, d.full_date LIMIT 20
