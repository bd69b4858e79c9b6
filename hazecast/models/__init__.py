"""Training, persistence, inference and explainability for forecast models."""
