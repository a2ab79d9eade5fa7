"""DataFrame-based audits and metrics for the fleet, its revenue and its geography."""
