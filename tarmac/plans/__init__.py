"""Named plans: flight reports, profiles and chart tables built from the operators."""
