"""Machine learning models for warehouse data. All train on Spark and return results however small the input is.

Logistic regression models are scored with column expressions built from their coefficients. Calling `transform`
would serialize the model's training summary into the tasks, along with the Spark session, which Spark 4.1 cannot
serialize once an `Observation` has been used.
"""
