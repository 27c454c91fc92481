"""Installs, funnels and acquisition channels."""
