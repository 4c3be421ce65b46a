-- Per equipment class: boxes by type and operations.
SELECT e.equipment_type,
  CAST(SUM(f.te_tc20) AS BIGINT) AS tc20_containers, CAST(SUM(f.te_tc40) AS BIGINT) AS tc40_containers,
  CAST(SUM(f.te_deba) AS BIGINT) AS deba_containers, CAST(SUM(f.te_emba) AS BIGINT) AS emba_containers,
  CAST(SUM(f.te_deba_oog) AS BIGINT) AS deba_oog, CAST(SUM(f.te_emba_oog) AS BIGINT) AS emba_oog,
  COUNT(DISTINCT f.call_key) AS operations
FROM fact_port_operations f JOIN dim_equipment e ON f.equipment_key = e.equipment_key
WHERE e.equipment_type IS NOT NULL
GROUP BY e.equipment_type
ORDER BY operations DESC, e.equipment_type
