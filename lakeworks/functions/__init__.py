"""Column expressions: days and calendars, text rules, exact money sums."""
