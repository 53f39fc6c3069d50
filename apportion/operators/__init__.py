"""DataFrame -> DataFrame building blocks of the allocation models."""
