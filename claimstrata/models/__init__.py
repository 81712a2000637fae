"""Statistical models of claims and contracts. Each query saves its fitted model for reuse."""
