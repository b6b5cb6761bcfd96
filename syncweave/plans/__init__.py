"""Plans composed from the operators: change sets, lookups and whole runs."""
