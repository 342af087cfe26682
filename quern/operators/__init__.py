"""DataFrame operators: filters, splits, metrics, trainers and scorers."""
