"""Operators: functions from DataFrames (a :class:`~passflow.sources.Tables` bundle) to DataFrames."""
