"""The 39 member-level features.

Each event log is aggregated in two steps. A *rollup* counts rows per member and day (or diagnosis
code); a second aggregation turns each member's rollup rows into features. Both steps use map-side
partial aggregation, so a skewed key, such as a shared account with a third of all events, shuffles
only a few rows per task. Rollups are additive across batches, so incremental and streaming jobs
can persist them and reuse the second step.
"""
