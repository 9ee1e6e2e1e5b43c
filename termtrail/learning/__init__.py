"""Machine learning models trained on documents and clicks."""
