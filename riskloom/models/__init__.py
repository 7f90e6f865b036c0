"""Training, scoring and explainability for credit default models."""
