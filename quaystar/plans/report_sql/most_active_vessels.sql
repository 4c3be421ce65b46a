-- The ten vessels with the most calls, with competition ranks over all vessels.
SELECT CAST(rnk AS INTEGER) AS rank, vessel_name, vessel_class, port_calls, containers_handled, avg_operation_hours FROM (
  SELECT RANK() OVER (ORDER BY port_calls DESC) AS rnk, * FROM (
    SELECT v.vessel_key, v.imo, v.vessel_name, v.vessel_class,
      COUNT(DISTINCT f.call_key) AS port_calls,
      CAST(SUM(f.containers_handled) AS BIGINT) AS containers_handled,
      CAST(CAST(sign(SUM(CAST(f.operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.operation_time*100 AS HUGEINT))) + COUNT(f.operation_time)) // NULLIF(2*COUNT(f.operation_time), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_operation_hours
    FROM fact_port_operations f JOIN dim_vessel v ON f.vessel_key = v.vessel_key
    GROUP BY v.vessel_key, v.imo, v.vessel_name, v.vessel_class
  ) g
) r ORDER BY port_calls DESC, imo, vessel_key LIMIT 10
