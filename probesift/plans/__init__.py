"""Model plans: fitting, scoring, importance, the forward curve and probe elimination."""
