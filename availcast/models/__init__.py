"""Statistical models for supply forecasting, traffic scoring and demand curve estimation."""
