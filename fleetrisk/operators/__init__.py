"""DataFrame operators: cleaning, features, distributions, rankings, risk, evaluation, models."""
