"""Statistical models of demand, riders and stations."""
