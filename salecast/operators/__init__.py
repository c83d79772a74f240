"""DataFrame operators, including the market join, feature engineering and evaluation metrics."""
