"""Readers of the landed tables and the first cleaning steps over them."""
