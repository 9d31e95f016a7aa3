"""Joins, sorts and aggregations that stay parallel under heavy key skew."""
