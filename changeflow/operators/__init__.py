"""DataFrame -> DataFrame operators: SCD folds, gold aggregates, point-in-time
lookups, audits and source comparisons."""
