-- needs: silver_tables
SELECT id AS employee_id,
       CASE WHEN lower(descr) LIKE '%maintenance%' OR lower(descr) LIKE '%technician%' THEN 'AUTHORIZED'
            WHEN lower(descr) LIKE '%supervisor%' OR lower(descr) LIKE '%manager%' THEN 'AUTHORIZED'
            WHEN lower(descr) LIKE '%welder%' OR lower(descr) LIKE '%painter%' THEN 'AFFECTED'
            WHEN lower(descr) LIKE '%operator%' OR lower(descr) LIKE '%inspector%' THEN 'AFFECTED'
            ELSE 'NONE' END AS role
FROM silver_people
