"""DataFrame operators: sale pricing, statistics, medians, report shapes,
data quality and re-issue handling."""
