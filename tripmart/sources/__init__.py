"""Read and validate raw inputs without modifying them."""
