"""Spark jobs over a retail loyalty programme's transaction ledger.

Cleans and pseudonymises raw till exports, then derives per-transaction voucher
features (balance, attached redemptions, day gaps, purchase flags) and reports
over them. Every job is a chain of DataFrame transforms built from Spark's own
joins, aggregates and windows.
"""

__version__ = "0.1.0"
