-- needs: silver_tables state_core lapse_core
WITH r AS (SELECT feature, psi FROM psi_rows UNION ALL SELECT 'max', max(psi) FROM psi_rows)
SELECT feature, psi, CASE WHEN psi < 0.10 THEN 'stable' WHEN psi < 0.25 THEN 'watch' ELSE 'retrain' END AS band,
       psi >= 0.25 AS retrain
FROM r
