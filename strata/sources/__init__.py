"""Reading deliveries and given tables; storing layers; serving copies."""
