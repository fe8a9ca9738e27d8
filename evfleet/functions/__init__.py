"""Column expressions: time parts, distance, identifiers, bits and hex.

Everything here returns a ``Column`` built from Spark's built-in functions,
so the expressions stay inside whole-stage code generation.
"""
