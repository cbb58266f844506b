"""Column expressions for text, time and JSON.

Arguments are column names or SQL expressions. Most expressions are built as SQL strings, which need
a single JVM call, whereas a tree of ``Column`` objects needs hundreds.
"""
