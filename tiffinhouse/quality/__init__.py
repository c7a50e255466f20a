"""Data quality reports that help fix issues at the source before they affect a settlement."""
