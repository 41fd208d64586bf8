"""Sources of the pet-shop sales engine."""
