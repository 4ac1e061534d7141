"""A toxicity classifier trained by weak supervision."""
