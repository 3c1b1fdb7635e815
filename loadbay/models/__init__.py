"""Models trained on historical loads and deliveries to plan future ones."""
