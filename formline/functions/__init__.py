"""Column expressions: name handling, value encodings and text parsing.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""
