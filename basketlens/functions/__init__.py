"""Column expressions: date parsing, day arithmetic, segment rules, formatting."""
