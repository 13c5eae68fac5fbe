"""Column helpers: rounding, ratios, band and code labels, wall-clock epoch arithmetic."""
