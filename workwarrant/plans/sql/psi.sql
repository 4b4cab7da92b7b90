-- needs: silver_tables state_core lapse_core
SELECT feature, psi FROM psi_rows
