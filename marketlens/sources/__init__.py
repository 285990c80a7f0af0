"""Readers for the order exports and the order-event topic."""
