"""Column expressions for type casting, cleaning and arithmetic. None uses a Python UDF."""
