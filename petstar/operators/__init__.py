"""Operators of the pet-shop sales engine."""
