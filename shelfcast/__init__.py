"""shelfcast: retail demand prediction as Spark jobs.

Cluster-then-regress sales prediction for item-outlet records, with the
file validation, staging, request and feed scoring around it. See README.md.
"""
