"""Column expressions: name quoting, field lookup, event times, units and HTTP headers."""
