"""Table operators: lazy ``DataFrame -> DataFrame`` functions built from Spark expressions."""
