-- The earliest floor(0.7 N) rows by (date, store, item) train.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
), r AS (SELECT *, row_number() OVER (ORDER BY date, store, item) AS rn, count(*) OVER () AS n FROM clean)
SELECT date, store, item, sales, CASE WHEN rn <= floor(0.7 * n) THEN 'train' ELSE 'test' END AS split FROM r
