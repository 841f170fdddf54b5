SELECT * FROM valid_sales
