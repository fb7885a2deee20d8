"""Data quality checks that validate feeds and stored tables against the declared rules.

Reconciliation checks read the incoming rows from `feeds`, which defaults to `source`.
"""
