"""Reports for finance and operations. Each reads a warehouse or a folder of staging tables."""
