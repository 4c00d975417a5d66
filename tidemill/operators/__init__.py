"""DataFrame transformations. Each operator works on either a streaming micro-batch or a full stored table."""
