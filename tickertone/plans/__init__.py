"""Predefined queries. Each takes a SparkSession and a data directory and uses default parameters.

Queries that run a job write to a new output directory under the cluster's shared directory. To
customize paths and parameters, call the job in ``tickertone.jobs`` directly.
"""
