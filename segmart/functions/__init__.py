"""Column expressions: filling, finiteness tests, vector forms, text and JSON parsing.

Everything here builds Spark SQL expressions, so it runs inside whole-stage
generated code on the executors.
"""
