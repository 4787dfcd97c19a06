"""DataFrame -> DataFrame building blocks of the click-through jobs."""
