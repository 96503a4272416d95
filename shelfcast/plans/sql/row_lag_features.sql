-- Lags and trailing means counted in rows of each series.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
)
SELECT date, store, item, sales, sales_lag_1, sales_lag_7, sales_lag_30, sales_rolling_mean_7, sales_rolling_mean_30
FROM (SELECT c.*,
    lag(sales, 1) OVER w AS sales_lag_1,
    lag(sales, 7) OVER w AS sales_lag_7,
    lag(sales, 30) OVER w AS sales_lag_30,
    CASE WHEN count(sales) OVER w7 = 7 THEN avg(sales) OVER w7 END AS sales_rolling_mean_7,
    CASE WHEN count(sales) OVER w30 = 30 THEN avg(sales) OVER w30 END AS sales_rolling_mean_30
  FROM clean c
  WINDOW w AS (PARTITION BY store, item ORDER BY date),
         w7 AS (PARTITION BY store, item ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w30 AS (PARTITION BY store, item ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
