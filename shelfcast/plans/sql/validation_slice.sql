-- Train rows of the holdout split with the month before the cutoff as validation (or the latest 20 percent).
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
), cut AS (SELECT CAST(date_trunc('month', max(date) - 30) AS DATE) AS cutoff FROM clean),
train AS (SELECT c.* FROM clean c, cut WHERE c.date < cut.cutoff),
nval AS (SELECT count(*) AS nv FROM train, cut WHERE date >= CAST(cutoff - INTERVAL 1 MONTH AS DATE)),
r AS (SELECT *, row_number() OVER (ORDER BY date, store, item) AS rn, count(*) OVER () AS n FROM train)
SELECT date, store, item, sales,
  CASE WHEN nv >= 100 THEN (CASE WHEN date >= CAST(cutoff - INTERVAL 1 MONTH AS DATE) THEN 'validation' ELSE 'fit' END)
       ELSE (CASE WHEN rn > floor(0.8 * n) THEN 'validation' ELSE 'fit' END) END AS role
FROM r, cut, nval
