"""Checkpointed streaming loads."""
