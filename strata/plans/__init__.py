"""Jobs: layer steps, runs and reports composed from the operators."""
