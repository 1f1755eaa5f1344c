"""Business logic as DataFrame transformations. Nothing in this package publishes a table."""
