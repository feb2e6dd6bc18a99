"""Column expressions used across the jobs: exact money and ratio rounding,
calendar keys and weekday names, and tree positions decoded from hex."""
