"""Model training, evaluation, persistence and inference."""
