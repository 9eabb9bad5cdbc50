"""Query plans of the three cohort jobs: participation, allocation, submissions."""
