"""Column expressions and the fixed vocabularies of the case data."""
