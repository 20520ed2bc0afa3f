"""Statistical models that validate the findings on discounts, prices, seasonality and customers."""
