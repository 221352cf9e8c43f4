"""DataFrame operators. All are keyed by unit ID and independent of row order."""
