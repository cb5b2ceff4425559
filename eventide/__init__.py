"""Event analytics on Spark: patterns, watermarks, running state, CDC and word counts.

Every operator is a function from DataFrame to DataFrame, usable with
``df.transform``. Keys, order columns, durations and conditions are arguments.
Order-sensitive operators take an explicit order column, because a DataFrame
has no arrival order of its own.
"""

from eventide.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
