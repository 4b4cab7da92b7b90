-- needs: silver_tables state_core clearance_core
SELECT DISTINCT employee_id, work_center_id, qualification_id,
       CASE WHEN qualification_state = 'MISSING' THEN 'No record of ' || coalesce(qualification_name, qualification_id)
            WHEN qualification_state = 'EXPIRED' THEN coalesce(qualification_name, qualification_id) || ' lapsed '
                 || CAST(CAST(DATE '2025-09-30' - expires_on AS INTEGER) AS VARCHAR) || ' days ago'
            WHEN qualification_state = 'REVOKED' THEN coalesce(qualification_name, qualification_id) || ' revoked: '
                 || coalesce(revoked_reason, 'no reason recorded')
            WHEN qualification_state = 'OUT_OF_SCOPE' THEN coalesce(qualification_name, qualification_id)
                 || ' is authorized for ' || scoped_to || ', not ' || location
            ELSE 'Current' END AS reason
FROM clearance_all WHERE work_date = DATE '2025-10-01' AND clearance = 'NOT_CLEARED'
