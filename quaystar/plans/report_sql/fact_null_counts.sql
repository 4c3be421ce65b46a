-- Facts lacking a call, vessel, berth or container count.
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  SELECT 'call_key' AS column_name, COUNT(*) FILTER (WHERE call_key IS NULL) AS null_count FROM fact_port_operations
  UNION ALL SELECT 'vessel_key', COUNT(*) FILTER (WHERE vessel_key IS NULL) FROM fact_port_operations
  UNION ALL SELECT 'berth_key', COUNT(*) FILTER (WHERE berth_key IS NULL) FROM fact_port_operations
  UNION ALL SELECT 'containers_handled', COUNT(*) FILTER (WHERE containers_handled IS NULL) FROM fact_port_operations
) t ORDER BY null_count DESC, column_name
