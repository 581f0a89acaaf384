"""Reading, conforming and quarantining the raw marketplace tables."""
