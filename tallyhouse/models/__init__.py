"""Models trained on warehouse data: segmentation, imputation, forecasting and anomaly detection."""
