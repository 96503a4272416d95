-- Training feature table: calendar parts, row lags, trailing means, whole-history profiles; warm-up rows dropped.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
), lagged AS (SELECT c.*,
    lag(sales, 1) OVER w AS sales_lag_1,
    lag(sales, 7) OVER w AS sales_lag_7,
    lag(sales, 30) OVER w AS sales_lag_30,
    CASE WHEN count(sales) OVER w7 = 7 THEN avg(sales) OVER w7 END AS sales_rolling_mean_7,
    CASE WHEN count(sales) OVER w30 = 30 THEN avg(sales) OVER w30 END AS sales_rolling_mean_30
  FROM clean c
  WINDOW w AS (PARTITION BY store, item ORDER BY date),
         w7 AS (PARTITION BY store, item ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w30 AS (PARTITION BY store, item ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)),
ip AS (SELECT item, avg(sales) AS item_avg_sales FROM clean GROUP BY item),
sp AS (SELECT store, avg(sales) AS store_avg_sales FROM clean GROUP BY store)
SELECT date, store, item, sales,
  CAST(day(date) AS INTEGER) AS day,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
  CAST(month(date) AS INTEGER) AS month,
  CAST(year(date) AS INTEGER) AS year,
  sales_lag_1, sales_lag_7, sales_lag_30, sales_rolling_mean_7, sales_rolling_mean_30,
  item_avg_sales, store_avg_sales,
  CAST(CASE WHEN month(date) * 100 + day(date) IN (101, 213, 214, 703, 704, 1030, 1031, 1123, 1124, 1223, 1224, 1225, 1230, 1231) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
  CAST(CASE WHEN isodow(date) IN (5, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_shopping_day
FROM lagged JOIN ip USING (item) JOIN sp USING (store)
WHERE sales_lag_1 IS NOT NULL AND sales_lag_7 IS NOT NULL AND sales_lag_30 IS NOT NULL
  AND sales_rolling_mean_7 IS NOT NULL AND sales_rolling_mean_30 IS NOT NULL
