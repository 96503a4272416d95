-- Bounds and size of the clean history.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
)
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
  count(DISTINCT (store, item)) AS series, count(DISTINCT store) AS stores,
  count(DISTINCT item) AS items, count(DISTINCT date) AS days
FROM clean
