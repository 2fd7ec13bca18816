"""Trip duration prediction: feature engineering, encoding, the two models and their evaluation."""
