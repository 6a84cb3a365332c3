"""Column expressions: exact arithmetic, calendar weeks, log measures and display text."""
