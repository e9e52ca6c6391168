"""Column expressions: parsing dirty text, lenient coercion and formatting.

Everything here builds ``pyspark.sql.Column`` expressions from built-in
functions, so it runs inside whole-stage code generation on the executors.
"""
