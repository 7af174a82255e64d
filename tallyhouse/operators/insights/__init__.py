"""Sales analytics: sketches, item identity resolution, forecasting and category prediction."""
