SELECT * FROM popularity_for_titles
