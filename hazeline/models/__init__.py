"""ML models: the AQI random forest, imported regressors, the next-hour forecast and station clustering."""
