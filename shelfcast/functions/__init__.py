"""Column expressions: key normalisation, calendar flags, keyed draws, model terms."""
