"""Customer history, lifecycle phases, cohorts, retention and acquisition."""
