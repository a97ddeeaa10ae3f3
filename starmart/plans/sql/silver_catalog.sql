SELECT * FROM silver_catalog
