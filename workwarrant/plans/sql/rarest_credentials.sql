-- needs: silver_tables state_core
WITH c AS (SELECT qualification_id, count(DISTINCT employee_id) AS worker_count FROM qstate GROUP BY qualification_id)
SELECT * FROM c WHERE worker_count = (SELECT min(worker_count) FROM c)
