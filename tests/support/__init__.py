"""Shared test helpers. All messages, names and pages in the tests are synthetic."""
