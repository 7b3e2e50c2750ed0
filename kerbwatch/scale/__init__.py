"""Building blocks that stay exact and distributed under heavy data skew."""
