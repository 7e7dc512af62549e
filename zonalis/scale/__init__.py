"""Utilities for balanced, fault-tolerant processing regardless of key skew."""
