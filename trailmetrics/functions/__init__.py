"""Column-expression builders shared by the operators.

Every function here returns a ``Column`` built from Spark's built-in functions,
so the work stays inside the JVM and whole-stage code generation.
"""
