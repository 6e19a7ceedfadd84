"""Warehouse storage: catalog tables per environment and layer, and the run log."""
