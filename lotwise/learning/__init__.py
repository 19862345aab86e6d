"""Models trained on sensor readings: failure risk, operating mode clustering and anomaly detection."""
