"""DataFrame-to-DataFrame operators. They take and return DataFrames, so the
same code serves batch jobs and streaming micro-batches."""
