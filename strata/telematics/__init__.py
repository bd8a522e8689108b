"""Telematics: driving events that vehicles send through a message broker."""
