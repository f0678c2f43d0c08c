"""DataFrame -> DataFrame building blocks and fitted estimators."""
