"""Data models, each a function that transforms DataFrames into a DataFrame. ``catalog`` defines their dependencies."""
