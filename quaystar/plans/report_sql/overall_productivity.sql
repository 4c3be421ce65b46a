-- Mean productivities over positive values only.
WITH a AS (
  SELECT CAST(CAST(sign(SUM(CAST(CASE WHEN vessel_gross_prdvty > 0 THEN vessel_gross_prdvty END*100 AS HUGEINT))) * ((2*abs(SUM(CAST(CASE WHEN vessel_gross_prdvty > 0 THEN vessel_gross_prdvty END*100 AS HUGEINT))) + COUNT(CASE WHEN vessel_gross_prdvty > 0 THEN vessel_gross_prdvty END)) // NULLIF(2*COUNT(CASE WHEN vessel_gross_prdvty > 0 THEN vessel_gross_prdvty END), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS gross,
         CAST(CAST(sign(SUM(CAST(CASE WHEN vessel_net_prdvty > 0 THEN vessel_net_prdvty END*100 AS HUGEINT))) * ((2*abs(SUM(CAST(CASE WHEN vessel_net_prdvty > 0 THEN vessel_net_prdvty END*100 AS HUGEINT))) + COUNT(CASE WHEN vessel_net_prdvty > 0 THEN vessel_net_prdvty END)) // NULLIF(2*COUNT(CASE WHEN vessel_net_prdvty > 0 THEN vessel_net_prdvty END), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS net,
         CAST(CAST(sign(SUM(CAST(CASE WHEN berth_prdvty > 0 THEN berth_prdvty END*100 AS HUGEINT))) * ((2*abs(SUM(CAST(CASE WHEN berth_prdvty > 0 THEN berth_prdvty END*100 AS HUGEINT))) + COUNT(CASE WHEN berth_prdvty > 0 THEN berth_prdvty END)) // NULLIF(2*COUNT(CASE WHEN berth_prdvty > 0 THEN berth_prdvty END), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS berth
  FROM fact_port_operations
)
SELECT metric, value FROM (
  SELECT 1 AS pos, 'Avg Vessel Gross Productivity' AS metric, gross AS value FROM a
  UNION ALL SELECT 2, 'Avg Vessel Net Productivity', net FROM a
  UNION ALL SELECT 3, 'Avg Berth Productivity', berth FROM a
) t ORDER BY pos
