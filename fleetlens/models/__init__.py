"""Machine learning models for demand forecasting, delivery time, service-level risk and waiting zones."""
