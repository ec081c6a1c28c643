"""Read-only analytical queries on players, teams, matches and feed health."""
