"""Versioned snapshot tables and the serving tables published on them."""
