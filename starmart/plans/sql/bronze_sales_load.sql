SELECT * FROM bronze_sales
