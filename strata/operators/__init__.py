"""Reusable table operators (``DataFrame -> DataFrame``)."""
