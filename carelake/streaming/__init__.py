"""Stream jobs: the analyses kept current while their input tables grow."""
