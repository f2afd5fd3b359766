"""Distributed building blocks: keep-first deduplication, gapless numbering, previous
row in a group, exact and approximate quantiles, feature state, ridge solvers."""
