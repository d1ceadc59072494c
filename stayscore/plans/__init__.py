"""End-to-end jobs on the HR data, composed from the operators."""
