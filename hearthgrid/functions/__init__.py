"""Column expressions. All use only Spark built-in functions, so no Python runs per row.

Building an expression costs one JVM call per operator. Columns are immutable and session-independent,
so large expressions are cached throughout the library.
"""
