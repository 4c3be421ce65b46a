-- Per equipment unit, facts without a known unit as one group.
SELECT e.eqp_type, e.eqp_type_custom,
  COUNT(DISTINCT e.equipment_key) AS equipment_units,
  COUNT(DISTINCT f.call_key) AS operations,
  CAST(CAST(sign(SUM(CAST(f.operating_time_avg*100 AS HUGEINT))) * ((2*abs(SUM(CAST(f.operating_time_avg*100 AS HUGEINT))) + COUNT(f.operating_time_avg)) // NULLIF(2*COUNT(f.operating_time_avg), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_operating_hours,
  CAST(SUM(f.containers_handled) AS BIGINT) AS total_containers_handled
FROM fact_port_operations f LEFT JOIN dim_equipment e ON f.equipment_key = e.equipment_key
GROUP BY e.equipment_key, e.eqp_id, e.eqp_type, e.eqp_type_custom
ORDER BY operations DESC, e.eqp_id NULLS LAST, e.equipment_key NULLS LAST
