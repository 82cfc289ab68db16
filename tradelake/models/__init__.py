"""Statistical models on historical trade data: seasonality, forecasting, partner clustering and product classification."""
