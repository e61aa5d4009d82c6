"""Hashtag analytics over captured social-media posts, built on Spark DataFrames.

Raw capture lines are validated, decoded and cleaned, then hashtags are counted,
ranked, tracked over time and related to each other. Every job is a plan of
DataFrame operators; see the README for the module map.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
