"""Statistical models that help detect anomalous extracts and imports.

Sums use integer arithmetic, which is order-independent, so scores are reproducible regardless of
how the rows are partitioned.
"""
