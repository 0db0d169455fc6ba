"""Data quality checks for records that the loads drop, overwrite or cannot parse."""
