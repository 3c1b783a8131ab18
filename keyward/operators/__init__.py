"""Access-control operators: functions from DataFrames to DataFrames."""
