"""Column expressions shared by the operators: time buckets and device
keys, distance, names and vendor prefixes."""
