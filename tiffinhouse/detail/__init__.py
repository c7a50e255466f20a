"""The detail layer: transforms staged records into dimension and fact tables."""
