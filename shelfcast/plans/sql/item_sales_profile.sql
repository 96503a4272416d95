-- Mean daily sales and row count per item over the clean history.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
)
SELECT item, avg(sales) AS item_avg_sales, count(*) AS rows FROM clean GROUP BY item
