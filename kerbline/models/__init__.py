"""Models for prediction, forecasting, adjusted effect estimation and clustering."""
