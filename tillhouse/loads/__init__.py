"""Warehouse table loads. A failed load leaves its target table unchanged."""
