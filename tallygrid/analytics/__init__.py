"""Tables for the revenue dashboard: totals, rankings and time series. Each product is counted once."""
