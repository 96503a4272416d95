-- Per load day: rows, late rows, largest delay, null rows, repeats and corrections.
WITH d AS (
  SELECT *,
    max(CASE WHEN sales IS NOT NULL AND NOT isnan(sales) THEN loaded_at END)
      OVER (PARTITION BY store, item, date) AS latest,
    row_number() OVER (PARTITION BY store, item, date, loaded_at ORDER BY loaded_at) AS copy_no
  FROM daily_sales
)
SELECT CAST(loaded_at AS DATE) AS load_day,
  count(*) AS rows,
  count(*) FILTER (WHERE loaded_at >= CAST(date + 2 AS TIMESTAMP)) AS late_rows,
  CAST(max(CAST(loaded_at AS DATE) - date) AS INTEGER) AS max_delay_days,
  count(*) FILTER (WHERE sales IS NULL OR isnan(sales)) AS null_rows,
  count(*) FILTER (WHERE NOT (sales IS NULL OR isnan(sales)) AND NOT (loaded_at < latest) AND copy_no > 1) AS repeated_rows,
  count(*) FILTER (WHERE NOT (sales IS NULL OR isnan(sales)) AND loaded_at < latest) AS superseded_rows
FROM d GROUP BY 1
