"""Rating, forecasting and player similarity models trained on the archives."""
