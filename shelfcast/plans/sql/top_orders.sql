-- The ten largest order lines per run, ties by store then item.
WITH fc AS (
  SELECT DISTINCT run_date, store, item, date,
    CASE WHEN p5 < 0 THEN 0.0 ELSE p5 END AS p5,
    CASE WHEN p60 < 0 THEN 0.0 ELSE p60 END AS p60,
    CASE WHEN p98 < 0 THEN 0.0 ELSE p98 END AS p98
  FROM (SELECT run_date, store, item, date, p5, p60,
          CASE WHEN isnan(p98) THEN NULL ELSE p98 END AS p98 FROM demand_forecasts)
), po AS (
  SELECT run_date, store, item,
    CAST(ceil(round(sum(p60), 6)) AS BIGINT) AS predicted_sales_int,
    CAST(ceil(round(coalesce(sum(p98), 0.0), 6)) AS BIGINT) AS order_volume
  FROM fc GROUP BY run_date, store, item
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_date ORDER BY order_volume DESC, store, item) AS INTEGER) AS rank FROM po
)
SELECT run_date, rank, store, item, predicted_sales_int, order_volume, order_volume - predicted_sales_int AS safety_buffer
FROM r WHERE rank <= 10
