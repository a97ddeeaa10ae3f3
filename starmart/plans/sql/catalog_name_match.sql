SELECT * FROM catalog_name_match
