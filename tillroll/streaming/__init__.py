"""Restartable streams for the quarantine, first line per order, refund totals, word counts and the daily report."""
