-- Every delivered row the cleaning step does not use, with the reason.
WITH d AS (
  SELECT *,
    max(CASE WHEN sales IS NOT NULL AND NOT isnan(sales) THEN loaded_at END)
      OVER (PARTITION BY store, item, date) AS latest,
    row_number() OVER (PARTITION BY store, item, date, loaded_at ORDER BY loaded_at) AS copy_no
  FROM daily_sales
)
SELECT date, store, item, sales, loaded_at,
  CASE WHEN sales IS NULL OR isnan(sales) THEN 'null_sales'
       WHEN loaded_at < latest THEN 'superseded'
       ELSE 'repeated' END AS reason
FROM d
WHERE sales IS NULL OR isnan(sales) OR loaded_at < latest OR copy_no > 1
