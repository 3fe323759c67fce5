"""Load plans: jobs that read input, apply the rules and commit the results to a warehouse."""
