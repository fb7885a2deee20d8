"""Loading, profiling, cleaning and summarising marketplace listings."""
