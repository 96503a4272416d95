-- The latest 30 clean rows of every series before 2024-01-01.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
), r AS (
  SELECT store, item, date, sales,
    CAST(row_number() OVER (PARTITION BY store, item ORDER BY date DESC) AS INTEGER) AS recency
  FROM clean WHERE date < DATE '2024-01-01'
)
SELECT * FROM r WHERE recency <= 30
