-- Monthly folds from the first month start on or after min(date) + 11 months up to max(date).
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
), b AS (SELECT min(date) AS lo, max(date) AS hi FROM clean),
s AS (SELECT CAST(CASE WHEN day(lo + INTERVAL 11 MONTH) = 1 THEN lo + INTERVAL 11 MONTH
                      ELSE date_trunc('month', lo + INTERVAL 11 MONTH) + INTERVAL 1 MONTH END AS DATE) AS first_cut, hi FROM b),
cuts AS (SELECT CAST(unnest(generate_series(first_cut, hi, INTERVAL 1 MONTH)) AS DATE) AS cutoff FROM s WHERE first_cut <= hi)
SELECT cutoff, strftime(cutoff, '%Y-%m') AS month,
  (SELECT count(*) FROM clean WHERE date < cutoff) AS train_rows,
  (SELECT count(*) FROM clean WHERE date >= cutoff AND date < cutoff + INTERVAL 1 MONTH) AS test_rows,
  (SELECT count(DISTINCT (store, item)) FROM clean WHERE date >= cutoff AND date < cutoff + INTERVAL 1 MONTH) AS test_series
FROM cuts
WHERE (SELECT count(*) FROM clean WHERE date >= cutoff AND date < cutoff + INTERVAL 1 MONTH) > 0
