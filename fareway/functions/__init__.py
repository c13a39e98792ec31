"""Column expressions shared by several pipeline steps."""
