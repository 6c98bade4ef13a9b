"""Models for hourly time series: gap filling, forecasting, clustering and anomaly detection."""
