-- needs: silver_tables state_core clearance_core
SELECT employee_id, work_date, work_center_id, qualification_id, issued_on, clearance,
       CASE WHEN qualification_state = 'MISSING' THEN 'No record of ' || coalesce(qualification_name, qualification_id)
            WHEN qualification_state = 'EXPIRED' THEN coalesce(qualification_name, qualification_id) || ' lapsed '
                 || CAST(CAST(DATE '2025-09-30' - expires_on AS INTEGER) AS VARCHAR) || ' days ago'
            WHEN qualification_state = 'REVOKED' THEN coalesce(qualification_name, qualification_id) || ' revoked: '
                 || coalesce(revoked_reason, 'no reason recorded')
            WHEN qualification_state = 'OUT_OF_SCOPE' THEN coalesce(qualification_name, qualification_id)
                 || ' is authorized for ' || scoped_to || ', not ' || location
            WHEN clearance = 'SUPERVISION_REQUIRED' THEN 'First time performing '
                 || coalesce(qualification_name, qualification_id) || ', in ' || work_center_desc
                 || '. Supervised performance required.'
            WHEN qualification_state = 'EXPIRING' THEN coalesce(qualification_name, qualification_id)
                 || ' expires in ' || CAST(days_until_expiry AS VARCHAR) || ' days'
            ELSE 'Current' END AS reason
FROM clearance_all
