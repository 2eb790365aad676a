"""DataFrame -> DataFrame operators, shared by batch jobs and stream micro-batches."""
