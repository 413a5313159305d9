-- Every row of the warehouse table.
SELECT * FROM published_sales
