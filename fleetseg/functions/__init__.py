"""Column expressions shared by the operators: CSV splitting, strict number
parsing and nearest-centre geometry.  All are built-in Spark expressions, so
they run inside whole-stage code generation with no Python per row."""
