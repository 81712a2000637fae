"""Reconciliation of claims against contracts, the silver table and other claims."""
