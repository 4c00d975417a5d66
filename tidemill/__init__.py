"""Replay-safe micro-batch analytics for text feeds and message logs, on PySpark.

Terminology: a *batch* is a tumbling window over arrival time, such as ten seconds, and results are
reported per batch. A *trigger* is the data Spark reads in one streaming micro-batch. A trigger may
contain many batches or part of one, and results are independent of trigger boundaries.
"""

__version__ = "0.1.0"
