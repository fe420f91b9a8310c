"""Preference and dwell models. Spark partitions and joins the data; numpy computes within tasks."""
