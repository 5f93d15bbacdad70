"""Scoring, forecasting, segmentation and record linkage models. Training data is pre-aggregated into weighted rows."""
