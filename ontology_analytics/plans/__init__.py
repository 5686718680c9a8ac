"""Query plans and the jobs that run them over a tables folder."""
