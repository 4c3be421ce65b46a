-- The 15 vessels with at least five calls and the highest delay percentage.
SELECT vessel_name, total_calls, delayed_calls, delay_percentage, avg_delay_weight FROM (
  SELECT v.vessel_key, v.imo, v.vessel_name,
    COUNT(DISTINCT f.call_key) AS total_calls,
    CAST(SUM(CASE WHEN f.status = 'delayed' THEN 1 ELSE 0 END) AS BIGINT) AS delayed_calls,
    CAST(CAST((2*10000*CAST(SUM(CASE WHEN f.status = 'delayed' THEN 1 ELSE 0 END) AS HUGEINT) + COUNT(DISTINCT f.call_key)) // NULLIF(2*COUNT(DISTINCT f.call_key), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS delay_percentage,
    CAST(CAST(sign(SUM(CAST(f.delay_weight*10000 AS HUGEINT))) * ((2*abs(SUM(CAST(f.delay_weight*10000 AS HUGEINT))) + COUNT(f.delay_weight)) // NULLIF(2*COUNT(f.delay_weight), 0)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4)) AS avg_delay_weight
  FROM fact_port_operations f JOIN dim_vessel v ON f.vessel_key = v.vessel_key
  GROUP BY v.vessel_key, v.imo, v.vessel_name
  HAVING COUNT(DISTINCT f.call_key) >= 5
) g ORDER BY delay_percentage DESC NULLS FIRST, imo, vessel_key LIMIT 15
