"""DataFrame -> DataFrame building blocks of the feature pipelines."""
