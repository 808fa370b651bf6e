"""Ready-made jobs: read the tables stored in a folder and run one report with its standard parameters."""
