-- Clean sales with the mean sales, on earlier days only, of all rows that share each categorical input.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
), parts AS (
  SELECT *,
    isodow(date) AS day_of_week, month(date) AS month, year(date) AS year,
    month(date) * 100 + day(date) IN (101, 213, 214, 703, 704, 1030, 1031, 1123, 1124, 1223, 1224, 1225, 1230, 1231) AS is_holiday,
    isodow(date) IN (5, 6) AS is_shopping_day
  FROM clean
), by_store AS (
  SELECT store, date, sum(sum(sales)) OVER earlier / sum(count(*)) OVER earlier AS mean_store
  FROM parts GROUP BY store, date
  WINDOW earlier AS (PARTITION BY store ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), by_item AS (
  SELECT item, date, sum(sum(sales)) OVER earlier / sum(count(*)) OVER earlier AS mean_item
  FROM parts GROUP BY item, date
  WINDOW earlier AS (PARTITION BY item ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), by_day_of_week AS (
  SELECT day_of_week, date, sum(sum(sales)) OVER earlier / sum(count(*)) OVER earlier AS mean_day_of_week
  FROM parts GROUP BY day_of_week, date
  WINDOW earlier AS (PARTITION BY day_of_week ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), by_month AS (
  SELECT month, date, sum(sum(sales)) OVER earlier / sum(count(*)) OVER earlier AS mean_month
  FROM parts GROUP BY month, date
  WINDOW earlier AS (PARTITION BY month ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), by_year AS (
  SELECT year, date, sum(sum(sales)) OVER earlier / sum(count(*)) OVER earlier AS mean_year
  FROM parts GROUP BY year, date
  WINDOW earlier AS (PARTITION BY year ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), by_is_holiday AS (
  SELECT is_holiday, date, sum(sum(sales)) OVER earlier / sum(count(*)) OVER earlier AS mean_is_holiday
  FROM parts GROUP BY is_holiday, date
  WINDOW earlier AS (PARTITION BY is_holiday ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), by_is_shopping_day AS (
  SELECT is_shopping_day, date, sum(sum(sales)) OVER earlier / sum(count(*)) OVER earlier AS mean_is_shopping_day
  FROM parts GROUP BY is_shopping_day, date
  WINDOW earlier AS (PARTITION BY is_shopping_day ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT date, store, item, sales,
  mean_store, mean_item, mean_day_of_week, mean_month, mean_year, mean_is_holiday, mean_is_shopping_day
FROM parts
JOIN by_store USING (store, date)
JOIN by_item USING (item, date)
JOIN by_day_of_week USING (day_of_week, date)
JOIN by_month USING (month, date)
JOIN by_year USING (year, date)
JOIN by_is_holiday USING (is_holiday, date)
JOIN by_is_shopping_day USING (is_shopping_day, date)
