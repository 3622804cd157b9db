"""Generic DataFrame operators with no weather or air quality domain logic."""
