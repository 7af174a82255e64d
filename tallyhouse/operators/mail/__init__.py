"""Operators for order emails already ingested into a table. They never access a mailbox."""
