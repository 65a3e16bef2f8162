"""DataFrame operators: contexts and propensities, vocabularies, policies,
schedules and data-quality profiles."""
