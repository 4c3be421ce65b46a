-- Vessel-port pairs (3+ calls) whose mean operation time most exceeds the port's.
WITH port_avg AS (
  SELECT port_key, CAST(sign(SUM(CAST(operation_time*100 AS HUGEINT))) * ((2*abs(SUM(CAST(operation_time*100 AS HUGEINT))) + COUNT(operation_time)) // NULLIF(2*COUNT(operation_time), 0)) AS HUGEINT) AS port_cents
  FROM fact_port_operations GROUP BY port_key
), pairs AS (
  SELECT v.vessel_key, v.imo, v.vessel_name, p.port_name, f.port_key,
    COUNT(DISTINCT f.call_key) AS calls,
    SUM(CAST(f.operation_time*100 AS HUGEINT)) AS s, COUNT(f.operation_time) AS n
  FROM fact_port_operations f JOIN dim_vessel v ON f.vessel_key = v.vessel_key
  JOIN dim_port p ON f.port_key = p.port_key
  GROUP BY v.vessel_key, f.port_key, v.imo, v.vessel_name, p.port_name
  HAVING COUNT(DISTINCT f.call_key) >= 3
), d AS (
  SELECT pairs.*, port_avg.port_cents, s - port_cents * n AS dn FROM pairs JOIN port_avg ON pairs.port_key = port_avg.port_key
)
SELECT vessel_name, port_name, calls,
  CAST(CAST(sign(s) * ((2*abs(s) + n) // NULLIF(2*n, 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS vessel_avg_operation_time,
  CAST(CAST(port_cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS port_avg_operation_time,
  CAST(CAST(sign(dn) * ((2*abs(dn) + n) // NULLIF(2*n, 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS difference
FROM d ORDER BY difference DESC NULLS FIRST, imo, port_name, vessel_key, port_key LIMIT 20
