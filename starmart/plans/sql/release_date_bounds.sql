SELECT * FROM release_bounds
