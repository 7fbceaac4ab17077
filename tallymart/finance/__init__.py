"""Accounts receivable, inventory levels and inventory costing."""
