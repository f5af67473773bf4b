"""Shared test utilities: synthetic inputs, brute-force reference implementations and comparison helpers."""
