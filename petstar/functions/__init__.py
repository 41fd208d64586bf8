"""Functions of the pet-shop sales engine."""
