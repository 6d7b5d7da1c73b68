"""Column expressions shared by the operators: paths, text, labels.

Everything here returns a ``Column`` built from built-in Spark functions, so it
stays inside whole-stage code generation.
"""
