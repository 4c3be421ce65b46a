-- Five headline delay figures.
WITH a AS (
  SELECT COUNT(DISTINCT f.call_key) AS total,
    SUM(CASE WHEN f.status = 'delayed' THEN 1 ELSE 0 END) AS delayed,
    SUM(CASE WHEN f.status = 'non delayed' THEN 1 ELSE 0 END) AS non_delayed,
    CAST(CAST(sign(SUM(CAST(f.delay_weight*10000 AS HUGEINT))) * ((2*abs(SUM(CAST(f.delay_weight*10000 AS HUGEINT))) + COUNT(f.delay_weight)) // NULLIF(2*COUNT(f.delay_weight), 0)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4)) AS avg_dw,
    SUM(f.containers_handled) AS boxes
  FROM fact_port_operations f
)
SELECT metric, value FROM (
  SELECT 1 AS pos, 'Total Operations' AS metric, CAST(total AS DECIMAL(24,4)) AS value FROM a
  UNION ALL SELECT 2, 'Delayed Operations', CAST(delayed AS DECIMAL(24,4)) FROM a
  UNION ALL SELECT 3, 'Non-Delayed Operations', CAST(non_delayed AS DECIMAL(24,4)) FROM a
  UNION ALL SELECT 4, 'Avg Delay Weight', CAST(avg_dw AS DECIMAL(24,4)) FROM a
  UNION ALL SELECT 5, 'Total Containers', CAST(boxes AS DECIMAL(24,4)) FROM a
) t ORDER BY pos
