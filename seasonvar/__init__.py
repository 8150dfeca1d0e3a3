"""Compute year-to-year variability of dated readings and cluster locations by that variability.

``functions`` provides column expressions, ``sources`` reads and writes files, ``operators``
provides DataFrame transformations, ``jobs`` and ``streaming`` contain end-to-end batch and
streaming jobs, and ``plans`` defines the named analyses that run on a directory of tables.
"""

__version__ = "0.1.0"
