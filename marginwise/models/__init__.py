"""Models trained on the raw tables: prices, freight, demand and vendor segments."""
