"""Loss analysis: totals, accumulations per contract, development over time, reporting lags and frequency."""
