"""Data marts for daily restaurant settlements and monthly courier payouts."""
