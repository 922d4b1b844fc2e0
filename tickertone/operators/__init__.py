"""Transformations from DataFrames to DataFrames, each covering all tickers in one pass.

Most only build a plan. Those that iterate, rank globally or read a costly step twice write that
step to the cluster's shared folder, and so do part of their work when they are called.
"""
