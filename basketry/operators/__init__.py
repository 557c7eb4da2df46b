"""Operators over DataFrames: mining, rules, recommendation, profiles, diffs."""
