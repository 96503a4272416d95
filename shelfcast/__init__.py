"""shelfcast: retail demand forecasting and replenishment as Spark DataFrame operators.

The package turns a raw daily point-of-sale feed into a clean sales panel,
builds leak-free calendar, lag and rolling features, fits MLlib demand and
quantile models, forecasts many series recursively, backtests the results and
turns forecasts into service-level reports, purchase orders and reorder
decisions for tables or streams of stock requests.

Sub-packages:

* ``sources``   -- readers with declared schemas, table and model sinks
* ``functions`` -- column expressions (calendar parts, clipping, parsing)
* ``operators`` -- DataFrame -> DataFrame operators (cleaning, features, ...)
* ``models``    -- MLlib point and quantile models and the recursive forecast
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- Structured Streaming versions of the feed and request jobs
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]
