"""Column expressions shared by the analyses (labels, exact sums, parsing)."""
