"""Plans of the pet-shop sales engine."""
