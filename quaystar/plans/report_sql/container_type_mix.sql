-- Box totals by type over facts with boxes, with the 20 and 40 foot shares.
SELECT tc20_total, tc40_total, deba_total, emba_total, deba_oog_total, emba_oog_total,
  CAST(CAST((2*10000*CAST(tc20_total AS HUGEINT) + total_containers) // NULLIF(2*total_containers, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS tc20_percentage,
  CAST(CAST((2*10000*CAST(tc40_total AS HUGEINT) + total_containers) // NULLIF(2*total_containers, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS tc40_percentage,
  total_containers
FROM (
  SELECT CAST(SUM(te_tc20) AS BIGINT) AS tc20_total, CAST(SUM(te_tc40) AS BIGINT) AS tc40_total,
    CAST(SUM(te_deba) AS BIGINT) AS deba_total, CAST(SUM(te_emba) AS BIGINT) AS emba_total,
    CAST(SUM(te_deba_oog) AS BIGINT) AS deba_oog_total, CAST(SUM(te_emba_oog) AS BIGINT) AS emba_oog_total,
    CAST(SUM(containers_handled) AS BIGINT) AS total_containers
  FROM fact_port_operations WHERE containers_handled > 0
) a
