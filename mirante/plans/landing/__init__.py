"""Jobs that process raw landing files from any subject area."""
