"""DataFrame-to-DataFrame operators of the readmission workload."""
