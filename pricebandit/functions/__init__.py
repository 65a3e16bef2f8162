"""Column expressions: reward and cost, calendar, placement paths, JSON numbers."""
