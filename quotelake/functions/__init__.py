"""Column functions: dates, numbers, symbols, periods and intervals."""
