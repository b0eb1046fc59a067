"""Reusable column expressions that centralise the business definitions."""
