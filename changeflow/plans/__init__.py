"""End-to-end plans: reconcile, transform and the daily refresh."""
