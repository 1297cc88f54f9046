"""Column expressions for registrar and LMS data formats. None uses a Python UDF."""
