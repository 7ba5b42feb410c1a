"""Structured Streaming versions of the bronze, silver and gold steps.

Each function starts a streaming query with a checkpoint folder, so a
stopped query resumes where it stopped and its file sink commits each
micro-batch exactly once.
"""
