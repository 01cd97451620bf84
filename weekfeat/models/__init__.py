"""Models trained on the features and on the data quality history."""
