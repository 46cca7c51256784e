"""Column expressions: sentence splitting, lexicon scoring, labels and formatting."""
