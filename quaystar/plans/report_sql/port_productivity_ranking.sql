-- Ports ranked by rounded mean berth productivity, NULL first.
SELECT CAST(RANK() OVER (ORDER BY avg_berth_productivity DESC NULLS FIRST) AS INTEGER) AS rank,
  port_name, calls, avg_berth_productivity, avg_vessel_productivity
FROM (
  SELECT p.port_name, COUNT(DISTINCT f.call_key) AS calls,
    CAST(CAST(sign(SUM(CAST(f.berth_prdvty*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.berth_prdvty*100 AS HUGEINT))) + COUNT(f.berth_prdvty)) // NULLIF(2*COUNT(f.berth_prdvty), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_berth_productivity,
    CAST(CAST(sign(SUM(CAST(f.vessel_gross_prdvty*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.vessel_gross_prdvty*100 AS HUGEINT))) + COUNT(f.vessel_gross_prdvty)) // NULLIF(2*COUNT(f.vessel_gross_prdvty), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_vessel_productivity
  FROM fact_port_operations f JOIN dim_port p ON f.port_key = p.port_key
  GROUP BY p.port_name
) g ORDER BY rank, port_name
