"""Column expressions: business rules, exact money arithmetic and strict CSV parsing."""
