"""DataFrame transformations: reports, billing rules, audits and analyses.

Reports and dashboard datasets count rows as stored, including duplicates. Billing rules, audits,
and the retention and collection analyses deduplicate by ID.

Joins to the plans table have no broadcast hint. Spark broadcasts it automatically based on size.
"""
