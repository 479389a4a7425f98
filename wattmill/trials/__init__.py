"""Trial runs: execute a write job against a scratch copy of the tables and return the results.

Trials preview the effect of a load, retention job or stream before it runs on the real warehouse. Each takes a
session and the location of the tables, leaves those tables unchanged, and returns rows read from the copy.
"""
