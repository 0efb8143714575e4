"""Input schemas, readers, validating loaders and atomic publishing of result tables."""
