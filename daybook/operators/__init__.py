"""DataFrame -> DataFrame building blocks of the sales pipeline."""
