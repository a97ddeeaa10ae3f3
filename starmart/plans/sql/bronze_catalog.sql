SELECT * FROM bronze_catalog
