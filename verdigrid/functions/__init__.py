"""Column expressions for the formulas and classification thresholds shared by all jobs."""
