"""Writers for predictions, reports, models and committed tables."""
