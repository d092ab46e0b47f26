"""Price model training, persistence, scoring, validation and explainability."""
