"""Operators over long ``(entity, time)`` tables; each returns a DataFrame."""
