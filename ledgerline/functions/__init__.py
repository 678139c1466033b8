"""Column expressions used by the line parsers and renderers."""
