"""Models for order propensity, territory clustering, volume forecasting and fraud scoring."""
