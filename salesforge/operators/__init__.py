"""DataFrame operators: cleaning, staging, marts, reports, checks and profiles."""
