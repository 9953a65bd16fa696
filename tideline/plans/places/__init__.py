"""Pickup points: conformed places, regions, payments and CRM views."""
