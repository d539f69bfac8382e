"""Scalar Column builders: money, calendar and text."""
