"""Row-level SQL expressions. Each helper takes and returns SQL strings, so wide projections are parsed in one call."""
