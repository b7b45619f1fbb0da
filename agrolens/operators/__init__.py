"""DataFrame operators: the building blocks the jobs in `agrolens.plans` compose."""
