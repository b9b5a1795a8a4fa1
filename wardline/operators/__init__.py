"""DataFrame -> DataFrame building blocks.  They are lazy: none of them runs an action."""
