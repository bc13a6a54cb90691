"""Input readers and output storage for any file system that Spark supports."""
