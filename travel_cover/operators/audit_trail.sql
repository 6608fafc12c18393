-- The audit log in log-id order with its position.
SELECT log_id, table_name, action, record_id, db_user, changed_at, old_status, new_status, note,
       row_number() OVER (ORDER BY log_id)::BIGINT AS position
FROM audit_log
