"""Rankings and models that consume the features."""
