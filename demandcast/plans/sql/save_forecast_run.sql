SELECT * FROM saved_forecasts
