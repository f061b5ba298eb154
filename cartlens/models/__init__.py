"""Prediction and scoring models trained on the user action and ad click logs."""
