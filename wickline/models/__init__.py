"""Statistical models fitted to the staged tables."""
