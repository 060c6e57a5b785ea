"""Recipes for the credit tables and the jobs built from the operators."""
