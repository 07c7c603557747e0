"""Streaming tables that continuously consume a CDC feed and handle out-of-order records."""
