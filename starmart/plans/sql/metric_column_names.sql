SELECT * FROM metric_names
