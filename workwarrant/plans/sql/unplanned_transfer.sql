-- needs: silver_tables state_core roster_core
SELECT * FROM unplanned
