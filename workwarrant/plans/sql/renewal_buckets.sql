-- needs: silver_tables state_core roster_core
SELECT bucket, count(*) AS n FROM renewals GROUP BY bucket
