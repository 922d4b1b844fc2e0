"""Learned models. Training and scoring run on Spark; only fixed-size parameters are collected."""
