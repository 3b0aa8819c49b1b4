"""Models for imputing missing values, detecting data entry errors and forecasting growth."""
