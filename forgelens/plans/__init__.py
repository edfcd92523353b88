"""Multi-operator plans: reports, comparisons, exports, snapshots."""
