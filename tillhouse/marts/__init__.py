"""Data marts, their reporting view and their serving tables."""
