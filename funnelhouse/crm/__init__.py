"""Reports over the cleaned enrolments and lead touches."""
