"""Models trained on trip data, using aggregations for fitting and joins for prediction."""
