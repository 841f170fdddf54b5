"""Gold layer: product replenishment recommendations and how they were derived."""
