"""Warehouse merge rules as pure DataFrame functions, shared by batch and streaming jobs."""
