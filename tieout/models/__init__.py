"""Jobs that train models on historical data or query an LLM."""
