"""Gradient-boosted trees on MLlib: features, training, cross-validation, tuning, stacking and explainability."""
