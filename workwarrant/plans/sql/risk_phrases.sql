-- needs: silver_tables state_core lapse_core
WITH l AS (
  UNPIVOT (SELECT * EXCLUDE (as_of) FROM imputed WHERE as_of = DATE '2025-09-30')
  ON days_to_expiry, prior_lapse_count, total_certs_held, training_backlog, schedule_pressure, is_regulated,
     proactive_renewal_behavior
  INTO NAME feature VALUE value
),
n AS (SELECT *, CAST(round(value) AS BIGINT) AS n FROM l)
SELECT employee_id, qualification_id, feature, value,
       CASE feature
         WHEN 'days_to_expiry' THEN CASE WHEN value <= 0 THEN 'certification already past expiry'
                                         WHEN value < 60 THEN 'certification expires in ' || n || ' days'
                                         WHEN value >= 3000 THEN 'certification does not expire'
                                         ELSE 'certification valid for ' || n || ' more days' END
         WHEN 'prior_lapse_count' THEN CASE WHEN n > 0 THEN n || ' prior ' || CASE WHEN n = 1 THEN 'lapse' ELSE 'lapses' END
                                                  || ' on record' ELSE 'no prior lapses' END
         WHEN 'training_backlog' THEN CASE WHEN n > 0 THEN n || ' overdue training ' || CASE WHEN n = 1 THEN 'item' ELSE 'items' END
                                           ELSE 'no training backlog' END
         WHEN 'schedule_pressure' THEN CASE WHEN value >= 8 THEN 'heavy upcoming hazardous schedule'
                                            WHEN value <= 3 THEN 'light upcoming schedule' END
         WHEN 'proactive_renewal_behavior' THEN CASE WHEN value < 0.4 THEN 'has not renewed ahead of expiry historically'
                                                     WHEN value > 0.6 THEN 'renews ahead of expiry'
                                                     ELSE 'mixed renewal history' END
       END AS phrase,
       CASE feature
         WHEN 'days_to_expiry' THEN CASE WHEN value < 60 THEN 'risk' ELSE 'protective' END
         WHEN 'prior_lapse_count' THEN CASE WHEN n > 0 THEN 'risk' ELSE 'protective' END
         WHEN 'training_backlog' THEN CASE WHEN n > 0 THEN 'risk' ELSE 'protective' END
         WHEN 'schedule_pressure' THEN CASE WHEN value >= 8 THEN 'risk' WHEN value <= 3 THEN 'protective' ELSE 'neutral' END
         WHEN 'proactive_renewal_behavior' THEN CASE WHEN value < 0.4 THEN 'risk' WHEN value > 0.6 THEN 'protective'
                                                     ELSE 'neutral' END
         ELSE 'neutral' END AS state
FROM n
