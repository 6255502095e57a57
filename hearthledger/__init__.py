"""hearthledger: a Spark warehouse for household-finance and home data.

Landed API batches (budgeting, accounting, time tracking, sensor history) are
version logs; the library turns them into typed current-state (silver) tables,
finance marts and dimensions (gold), reports, data-quality checks and
streaming equivalents, all as lazy Spark DataFrame plans.
"""

__version__ = "0.1.0"
