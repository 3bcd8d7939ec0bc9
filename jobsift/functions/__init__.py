"""Column expressions shared by the operators: text, dates, numbers, JSON and vocabularies."""
