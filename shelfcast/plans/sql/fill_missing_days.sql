-- Dense daily panel per series between its first and last clean day.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
), bounds AS (
  SELECT store, item, min(date) AS first_day, max(date) AS last_day FROM clean GROUP BY store, item
), days AS (
  SELECT store, item, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
)
SELECT d.date, d.store, d.item, coalesce(c.sales, 0.0) AS sales, c.sales IS NULL AS filled
FROM days d LEFT JOIN clean c USING (store, item, date)
