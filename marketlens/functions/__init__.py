"""Column expressions: score cleaning, derived fact columns, the event JSON codec."""
