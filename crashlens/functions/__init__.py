"""Column expressions.  Every function takes and returns ``Column`` objects,
so it runs inside Spark's generated code with no Python in the row path."""
