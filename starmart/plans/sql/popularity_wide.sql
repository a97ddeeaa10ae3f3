SELECT * FROM popularity_wide
