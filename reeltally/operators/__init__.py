"""DataFrame operators shared across jobs. Each stays distributed under heavy key skew."""
