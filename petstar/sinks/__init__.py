"""Sinks of the pet-shop sales engine."""
