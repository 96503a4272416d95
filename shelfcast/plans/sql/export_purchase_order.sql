-- The latest run's order lines with positive volume, with product code and trimmed name.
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
)
SELECT po.store, po.item, p.sku, trim(p.name) AS name, po.predicted_sales_int, po.order_volume,
  po.order_volume - po.predicted_sales_int AS safety_buffer
FROM po LEFT JOIN products p USING (item)
WHERE po.run_date = (SELECT max(run_date) FROM po) AND po.order_volume > 0
