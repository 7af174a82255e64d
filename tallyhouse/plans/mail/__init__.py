"""Queries over the order mailbox."""
