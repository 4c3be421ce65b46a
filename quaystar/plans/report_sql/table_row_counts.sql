-- Rows in each warehouse table.
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'dim_berth' AS table_name, COUNT(*) AS row_count FROM dim_berth
  UNION ALL SELECT 'dim_call', COUNT(*) FROM dim_call
  UNION ALL SELECT 'dim_date', COUNT(*) FROM dim_date
  UNION ALL SELECT 'dim_equipment', COUNT(*) FROM dim_equipment
  UNION ALL SELECT 'dim_port', COUNT(*) FROM dim_port
  UNION ALL SELECT 'dim_service', COUNT(*) FROM dim_service
  UNION ALL SELECT 'dim_ship_owner', COUNT(*) FROM dim_ship_owner
  UNION ALL SELECT 'dim_vessel', COUNT(*) FROM dim_vessel
  UNION ALL SELECT 'fact_port_operations', COUNT(*) FROM fact_port_operations
) t ORDER BY table_name
