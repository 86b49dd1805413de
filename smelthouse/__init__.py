"""A medallion-architecture sales warehouse on PySpark: raw bronze, cleaned silver and a gold star schema."""
