"""Models trained on the weighing history: missing-value imputation, forecasting and peer segmentation."""
