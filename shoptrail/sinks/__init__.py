"""Output sinks: overwritable result tables, incrementally written tables and key-value stores."""
