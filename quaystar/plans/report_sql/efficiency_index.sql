-- The 20 most efficient vessel-port pairs (3+ calls), ranked by a combined index.
WITH g AS (
  SELECT v.vessel_key, f.port_key, v.imo, v.vessel_name, p.port_name,
    SUM(CAST(f.operation_time*100 AS HUGEINT)) AS s1, COUNT(f.operation_time) AS c1,
    SUM(CAST(f.delay_weight*10000 AS HUGEINT)) AS s2, COUNT(f.delay_weight) AS c2,
    SUM(CAST(f.idle_time_before_ops*100 AS HUGEINT)) AS s3, COUNT(f.idle_time_before_ops) AS c3
  FROM fact_port_operations f JOIN dim_vessel v ON f.vessel_key = v.vessel_key
  JOIN dim_port p ON f.port_key = p.port_key
  WHERE f.operation_time > 0
  GROUP BY v.vessel_key, f.port_key, v.imo, v.vessel_name, p.port_name
  HAVING COUNT(DISTINCT f.call_key) >= 3
), x AS (
  SELECT *, 100*s1*c2*c3 + 10*s2*c1*c3 + 100*s3*c1*c2 AS num,
            CASE WHEN c1 > 0 AND c2 > 0 AND c3 > 0 THEN 300*CAST(c1 AS HUGEINT)*c2*c3 END AS den
  FROM g
), e AS (
  SELECT vessel_key, port_key, imo, vessel_name, port_name,
    CAST(CAST(sign(num) * ((2*abs(num) + den) // (2*den)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS efficiency_index
  FROM x
)
SELECT CAST(RANK() OVER (ORDER BY efficiency_index ASC NULLS LAST) AS INTEGER) AS rank, vessel_name, port_name, efficiency_index
FROM e ORDER BY efficiency_index ASC NULLS LAST, imo, port_name, vessel_key, port_key LIMIT 20
