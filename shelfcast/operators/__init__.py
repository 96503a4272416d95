"""DataFrame -> DataFrame operators of the forecasting and replenishment workflow."""
