"""Column expressions shared by the operators: text rules, token checks, time formats, join helpers."""
