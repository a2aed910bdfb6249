"""Models trained on fact data: forecasting, imputation, station clustering and sensor drift."""
