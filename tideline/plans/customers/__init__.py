"""Customers: app accounts, subscriptions, profiles and segments."""
