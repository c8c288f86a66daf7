"""Runnable jobs: each takes a session and the folder holding the tables.

Every function here reads the tables it needs, applies the operators and
returns a DataFrame (or writes tables and returns what they hold).
"""
