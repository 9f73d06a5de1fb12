"""Billing jobs for invoices, tariffs and customers."""
