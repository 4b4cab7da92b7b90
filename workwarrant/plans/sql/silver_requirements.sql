-- needs: silver_tables
SELECT * FROM silver_wc_req
