"""Reports and indicators over the staged tables."""
