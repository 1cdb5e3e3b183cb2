"""Models trained on lake data: forecasting, clustering, classification, anomaly detection and regression."""
