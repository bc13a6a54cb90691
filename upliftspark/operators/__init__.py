"""DataFrame transformations that perform no external I/O."""
