"""Column expressions that parse, decode and normalize raw report fields."""
