"""Column expressions built only from Spark built-in functions.

Everything here returns a :class:`pyspark.sql.Column`, so it stays inside
whole-stage code generation and is evaluated on the executors.
"""
