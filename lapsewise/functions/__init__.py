"""Column expressions: business rules, exact arithmetic and strict JSON and CSV parsing."""
