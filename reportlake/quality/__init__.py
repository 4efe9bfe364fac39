"""Quality checks for bad data that the pipeline would silently propagate, drop or corrupt."""
