"""Column expressions shared by all jobs, for numeric values, months and coordinates.

Like Spark's own functions, they take column names (or SQL field references and function calls) and
return a Column. All of them use built-in expressions that support code generation.
"""
