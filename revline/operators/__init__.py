"""The reports and measures, each a function of the star-schema model."""
