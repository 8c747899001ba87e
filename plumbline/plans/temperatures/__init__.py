"""Daily temperatures: cleaning, seasonal statistics, seasonal curves and the versioned history."""
