-- Facts per delay-weight band, High first, with each band's share.
WITH b AS (
  SELECT CASE WHEN delay_weight < 0.3 THEN 'Very Low (0.0-0.3)' WHEN delay_weight < 0.6 THEN 'Low (0.3-0.6)'
              WHEN delay_weight < 0.8 THEN 'Medium (0.6-0.8)' ELSE 'High (0.8+)' END AS delay_category,
         CASE WHEN delay_weight < 0.3 THEN 4 WHEN delay_weight < 0.6 THEN 3 WHEN delay_weight < 0.8 THEN 2 ELSE 1 END AS pos
  FROM fact_port_operations WHERE delay_weight IS NOT NULL
), g AS (SELECT delay_category, pos, COUNT(*) AS operation_count FROM b GROUP BY delay_category, pos)
SELECT delay_category, CAST(operation_count AS BIGINT) AS operation_count,
  CAST(CAST((2*10000*CAST(operation_count AS HUGEINT) + (SELECT SUM(operation_count) FROM g)) // NULLIF(2*(SELECT SUM(operation_count) FROM g), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS percentage
FROM g ORDER BY pos
