SELECT * FROM catalog_best_record
