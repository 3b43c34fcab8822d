"""Jobs that train, apply and explain the risk models."""
