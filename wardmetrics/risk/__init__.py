"""Readmission risk: features, patient-grouped folds, two MLlib models and their evaluation."""
