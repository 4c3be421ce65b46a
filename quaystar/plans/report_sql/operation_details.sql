-- The 20 facts with the lowest fact_key, with their members' labels.
SELECT f.fact_key, f.call_key, v.vessel_name, v.imo, p.port_name, b.berth_id, s.service_name,
  f.containers_handled, f.operation_time AS operation_hours, f.berth_operation_time AS berth_operation_hours,
  f.status, f.delay_weight, d.full_date AS arrival_date
FROM (SELECT * FROM fact_port_operations ORDER BY fact_key LIMIT 20) f
LEFT JOIN dim_vessel v ON f.vessel_key = v.vessel_key
LEFT JOIN dim_port p ON f.port_key = p.port_key
LEFT JOIN dim_berth b ON f.berth_key = b.berth_key
LEFT JOIN dim_service s ON f.service_key = s.service_key
LEFT JOIN dim_date d ON f.arrival_date_key = d.date_key
ORDER BY f.fact_key
