"""Reading input tables and feature-view sources; writing feature tables and snapshots."""
