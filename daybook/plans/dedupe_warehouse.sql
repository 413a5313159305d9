-- Each distinct warehouse row once.
SELECT DISTINCT * FROM published_sales
