"""tickwise: daily market-data analytics and table upkeep as Spark DataFrame jobs.

Modules:
  sources    - reading project tables, landed CSV exports, JSON histories, snapshots
  functions  - column-level helpers (lenient parsing, text normalisation, labels)
  operators  - DataFrame -> DataFrame building blocks (bars, indicators, screening,
               backtests, tier history, holdings, SCD type 2, reconciliation)
  plans      - named jobs that read a folder of tables and return a result DataFrame
  streaming  - Structured Streaming refresh of bar histories and tiers
"""

__version__ = "0.1.0"
