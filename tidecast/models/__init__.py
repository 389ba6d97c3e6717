"""Boosted-tree forecasters: one pooled model fitted by MLlib, or one small model per series fitted in tasks."""
