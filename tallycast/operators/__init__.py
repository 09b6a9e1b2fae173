"""Reusable DataFrame transformations for regions, panels, geometry and statistics."""
