"""DataFrame transformations. Operators that require fitting are `pyspark.ml` estimators."""
