"""Partner product catalogue processing: raw JSON responses, products and prices."""
